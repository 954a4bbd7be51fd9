WITH actual AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place,
           * EXCLUDE (file_name, line_no, reject_reason)
    FROM {{lease_export_load}} WHERE reject_reason IS NULL
), expected AS (
    SELECT file_name,
           row_number() OVER (PARTITION BY file_name ORDER BY idleaseparameters) AS place,
           l.*
    FROM (SELECT DISTINCT file_name, idleaseparameters FROM actual)
    JOIN leaseparameters l USING (idleaseparameters)
), misplaced AS (
    (FROM actual EXCEPT FROM expected) UNION (FROM expected EXCEPT FROM actual)
), unmatched AS (
    (SELECT * EXCLUDE (place) FROM actual EXCEPT ALL SELECT * EXCLUDE (place) FROM expected)
    UNION (SELECT * EXCLUDE (place) FROM expected EXCEPT ALL SELECT * EXCLUDE (place) FROM actual)
)
SELECT file_name,
       (SELECT count(*) FROM actual a WHERE a.file_name = h.file_name) AS actual_rows,
       (SELECT count(*) FROM expected e WHERE e.file_name = h.file_name) AS expected_rows,
       file_name NOT IN (SELECT file_name FROM unmatched) AS same_rows,
       file_name NOT IN (SELECT file_name FROM misplaced) AS same_order,
       (SELECT min(place) FROM misplaced m WHERE m.file_name = h.file_name) AS first_difference
FROM {{export_header_check}} h
WHERE accepted
