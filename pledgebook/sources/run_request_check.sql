WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(run_year, '[0-9]{4}') AND run_year >= '1900'
                 AND regexp_full_match(run_month, '[0-9]{1,2}')
                 AND regexp_full_match(run_day, '[0-9]{1,2}')
                THEN try_cast(run_year || '-' || run_month || '-' || run_day AS DATE)
           END AS as_of_date,
           CASE WHEN regexp_full_match(fx, '[0-9]+(\.[0-9]+)?')
                THEN nullif(try_cast(fx AS DOUBLE), 0) END AS run_rate
    FROM run_request
), judged AS (
    SELECT *,
           CASE WHEN as_of_date IS NULL THEN 'bad_date'
                WHEN run_rate IS NULL THEN 'bad_fx'
                WHEN coalesce(len(status_list), 0) = 0
                  OR list_count(status_list) < len(status_list) THEN 'bad_status_list'
                WHEN status_detail_ignore IS NULL
                  OR list_count(status_detail_ignore) < len(status_detail_ignore)
                THEN 'bad_ignore_list'
                WHEN list_count(lease_id_list) < len(lease_id_list) THEN 'bad_lease_list'
           END AS problem
    FROM parsed
)
SELECT request_id, as_of_date, run_rate, problem,
       coalesce(list_unique(lease_id_list), 0)::INT AS listed_leases,
       problem IS NULL AND row_number() OVER (
           PARTITION BY problem, last_day(as_of_date)
           ORDER BY requested_at DESC NULLS LAST, request_id DESC) = 1 AS is_latest
FROM judged
