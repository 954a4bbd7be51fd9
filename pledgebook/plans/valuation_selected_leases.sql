FROM {{lease_valuation}} WHERE lease_id IN (2, 33)
