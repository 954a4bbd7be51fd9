WITH split AS (
    SELECT file_name, line_no, accepted,
           regexp_replace(line_text, '\r$', '') || ',' AS line,
           regexp_full_match(line, '(("([^"]|"")*"|[^",]*),){15}') AS has_shape,
           [nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM lease_export JOIN {{export_header_check}} USING (file_name)
    WHERE line_no <> 1
), typed AS (
    SELECT *,
           try_cast(regexp_extract(f[1], '^-?\d+$') AS BIGINT) AS idleaseparameters,
           f[2] AS status_detail, f[3] AS leasename, f[4] AS funder, f[5] AS product,
           f[6] AS status,
           try_cast(regexp_extract(f[7], '^-?\d+(\.\d\d?)?$') AS DECIMAL(18, 2)) AS draw,
           f[8] AS currency,
           try_cast(regexp_extract(f[9], '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') AS DOUBLE) AS fx,
           f[10] AS industry, f[11] AS equipmenttype,
           try_cast(regexp_extract(f[12], '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') AS DOUBLE) AS coupon,
           try_cast(if(regexp_full_match(f[13], '\d\d/\d\d/\d\d'),
               concat('20', f[13][7:8], '-', f[13][4:5], '-', f[13][1:2]), NULL) AS DATE)
               AS firstpaymentdate,
           try_cast(regexp_extract(f[14], '^-?\d+$') AS INT) AS duration,
           try_cast(if(regexp_full_match(f[15], '\d\d/\d\d/\d\d'),
               concat('20', f[15][7:8], '-', f[15][4:5], '-', f[15][1:2]), NULL) AS DATE)
               AS closingdate
    FROM split
), judged AS (
    SELECT file_name, line_no,
           CASE WHEN NOT accepted THEN 'bad_header'
                WHEN NOT has_shape THEN 'bad_shape'
                WHEN isinf(fx) OR isinf(coupon)
                  OR [f[n] IS NULL FOR n IN [1, 7, 9, 12, 13, 14, 15]]
                     <> [idleaseparameters IS NULL, draw IS NULL, fx IS NULL, coupon IS NULL,
                         firstpaymentdate IS NULL, duration IS NULL, closingdate IS NULL]
                THEN 'bad_value'
                WHEN idleaseparameters IS NULL THEN 'no_id' END AS reject_reason
    FROM typed
)
SELECT j.*, t.* EXCLUDE (file_name, line_no, accepted, line, has_shape, f)
FROM judged j
LEFT JOIN typed t ON t.file_name = j.file_name AND t.line_no = j.line_no AND reject_reason IS NULL
