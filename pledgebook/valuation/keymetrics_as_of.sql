SELECT idlease AS lease_id, quarter_end, ltvfacilityde AS ltv, irr, deleted_at,
       count(*) OVER (PARTITION BY idlease, quarter_end, deleted_at) AS tied_rows
FROM (SELECT *, unnest(['2023-03-31', '2023-06-30', '2023-09-30', '2023-12-31']::DATE[]) quarter_end
      FROM keymetrics WHERE idlease IS NOT NULL)
WHERE deleted_at IS NULL OR epoch_us(deleted_at) >= epoch_us(quarter_end + 1)
QUALIFY row_number() OVER (
    PARTITION BY idlease, quarter_end
    ORDER BY deleted_at NULLS LAST, ltvfacilityde DESC NULLS LAST, irr DESC NULLS LAST) = 1
