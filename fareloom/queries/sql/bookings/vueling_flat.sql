-- The readable Vueling rows.
SELECT * EXCLUDE (is_readable) FROM vueling_seats WHERE is_readable
