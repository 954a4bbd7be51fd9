SELECT *, NULL::BIGINT AS last_change_id
FROM leaseparameters ANTI JOIN lease_change USING (idleaseparameters)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, change_type), change_id AS last_change_id
FROM (FROM lease_change
      QUALIFY row_number() OVER (
          PARTITION BY idleaseparameters ORDER BY changed_at DESC, change_id DESC) = 1)
WHERE change_type <> 'D'
