WITH files AS (
    SELECT file_name,
           string_split(lower(regexp_replace(
               max(line_text) FILTER (line_no = 1), '^\x{FEFF}|\r$', '', 'g')), ',') AS header,
           count(*) FILTER (line_no <> 1) AS data_lines,
           ['l.idleaseparameters', 'l.status_detail', 'l.leasename', 'l.funder', 'l.product',
            'l.status', 'l.draw', 'l.currency', 'l.fx', 'l.industry', 'l.equipmenttype', 'l.coupon',
            'l.firstpaymentdate', 'l.duration', 'l.closingdate'] AS expected
    FROM lease_export GROUP BY file_name
)
SELECT file_name,
       [e FOR e IN expected IF NOT list_contains(coalesce(header, []), e)] AS missing_columns,
       [h FOR h IN coalesce(header, []) IF NOT list_contains(expected, h)] AS unexpected_columns,
       coalesce(list_bool_and([starts_with(h, 'l.') FOR h IN header]), false) AS all_prefixed,
       coalesce(header = expected, false) AS accepted,
       data_lines
FROM files
