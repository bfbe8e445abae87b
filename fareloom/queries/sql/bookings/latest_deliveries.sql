-- The rows of each priced booking's latest file, with the month in which the booking was first made.
SELECT *, date_trunc('month', min(booking_created_at) OVER (PARTITION BY booking_id))::DATE AS booking_month
FROM landed_bookings
WHERE source_system = 'Vueling' AND booking_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY booking_id ORDER BY landed_at DESC, row_id DESC) = 1
