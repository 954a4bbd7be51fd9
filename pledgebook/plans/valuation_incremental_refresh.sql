WITH updated AS (SELECT * EXCLUDE (last_change_id) FROM {{lease_master_upsert}})
SELECT *, lease_id IN (SELECT idleaseparameters FROM lease_change) AS refreshed
FROM (WITH leaseparameters AS (FROM updated) FROM {{lease_valuation}})
