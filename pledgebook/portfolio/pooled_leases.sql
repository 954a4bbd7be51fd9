-- Each lease of the valuation once, with its greatest loan to value.
SELECT *, base_curr_as_of_fx_date::VARCHAR::DECIMAL(38, 2) AS cents,
       coalesce(nullif(upper(replace(trim(industry, ' '), 'ß', 'SS')), ''), 'UNKNOWN') AS trade,
       nullif(regexp_replace(trim(regexp_replace(lease_name, '[ \t\r\n]+', ' ', 'g'), ' '),
                             ' [0-9]+$', ''), '') AS lessee
FROM {{lease_valuation}}
QUALIFY row_number() OVER (PARTITION BY lease_id ORDER BY ltv DESC NULLS LAST) = 1
