-- One typed row per record whose second field is a real time and whose eighth is a real date.
SELECT * FROM (
    SELECT row_id, f[0], created, f[2], f[3], f[4], f[5], f[6], departs, f[8], f[9], f[10]
    FROM $raw.$source
    LATERAL VIEW explode(array(split(c1 || repeat(',', 10), ',', 12))) AS f
    LATERAL VIEW inline(array(struct(
        try_cast(if(f[1] RLIKE r'\A$date $clock\z', f[1], NULL) AS TIMESTAMP_NTZ),
        try_cast(if(f[7] RLIKE r'\A$date\z', f[7], NULL) AS DATE)
    ))) AS created, departs
    WHERE created IS NOT NULL AND departs IS NOT NULL
) AS records (row_id, $fields)
