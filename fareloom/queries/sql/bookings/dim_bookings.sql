-- One row per booking, labelled with its greatest route.
SELECT
    booking_id, source_system,
    md5(source_system || '|' || booking_id) AS booking_sk,
    min(booking_created_at) OVER booking AS booking_created_at,
    origin AS any_origin,
    destination AS any_destination
FROM stg_bookings
WINDOW booking AS (PARTITION BY booking_id, source_system)
QUALIFY row_number() OVER (booking ORDER BY origin DESC NULLS LAST, destination DESC NULLS LAST) = 1
