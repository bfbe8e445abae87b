WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM documents
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines WHERE bare <> ''
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER downwards AS last_line,
           [bare, lead(bare) OVER downwards, lead(bare, 2) OVER downwards] AS content
    FROM filled WINDOW downwards AS (PARTITION BY doc_id ORDER BY number)
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS removed
    FROM (FROM windows WHERE last_line IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1)
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS text,
           count(removed) AS n_removed_lines
    FROM lines LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
