-- Streams that have caught up hold what the full build does.
SELECT * FROM stg_bookings
