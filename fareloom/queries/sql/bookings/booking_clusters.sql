-- Clusters as the transitive closure of links.
WITH RECURSIVE keyed AS (
    SELECT DISTINCT source_system, booking_id, source_system || '|' || booking_id AS booking, ticket_number
    FROM bookings_standardized
    WHERE booking_id IS NOT NULL
),
shared_seats AS (
    SELECT source_a || '|' || booking_id_a AS a, source_b || '|' || booking_id_b AS b
    FROM cross_source_matches
    WHERE distance = 0
),
links AS (
    SELECT a, b FROM shared_seats
    UNION
    SELECT b, a FROM shared_seats
    UNION
    SELECT one.booking, other.booking
    FROM keyed AS one
    JOIN keyed AS other USING (ticket_number)
    WHERE trim(ticket_number, '0') <> ''
),
reachable (source_system, booking_id, other) AS (
    SELECT source_system, booking_id, booking FROM keyed
    UNION
    SELECT source_system, booking_id, b FROM reachable JOIN links ON a = other
)
SELECT source_system, booking_id, min(other) AS cluster_key, count(DISTINCT other) AS cluster_size
FROM reachable
GROUP BY ALL
