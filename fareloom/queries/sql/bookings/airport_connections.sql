-- Shortest ways by breadth-first search.
WITH RECURSIVE routes AS (
    SELECT DISTINCT origin, destination FROM current_segments WHERE is_live AND origin <> destination
),
ways (origin, destination, legs, first_stop) USING KEY (origin, destination) AS (
    SELECT origin, destination, 1, destination FROM routes
    UNION ALL
    SELECT way.origin, route.destination, min(way.legs) + 1, min(way.first_stop)
    FROM ways AS way
    JOIN routes AS route ON route.origin = way.destination AND route.destination <> way.origin
    ANTI JOIN recurring.ways AS known ON known.origin = way.origin AND known.destination = route.destination
    GROUP BY way.origin, route.destination
)
SELECT * FROM ways
