-- A quotient is rounded by way of its text, so that a printed half rounds away from zero.
SELECT l.idleaseparameters AS lease_id, funder,
       upper(replace(leasename, 'ß', 'SS')) AS lease_name, product, status,
       (draw / at_closing)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS draw,
       (dmd_prin / at_run)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS base_as_of_fx_date,
       (curr_dmd_prin / at_run)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS base_curr_as_of_fx_date,
       (dmd_prin / at_closing)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS base_as_of_closing_fx,
       (curr_dmd_prin / at_closing)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS base_curr_as_of_closing_fx,
       upper(replace(l.currency, 'ß', 'SS')) AS currency,
       if(l.currency = 'USD', 0, l.fx) AS closing_fx,
       industry, equipmenttype AS equipment_type, ltvfacilityde AS ltv, coupon, irr,
       firstpaymentdate AS first_payment_date, duration AS term,
       round(if(months < 0, 0, months)) AS season,
       round(if(duration < months, 0, duration - months)) AS life,
       closingdate AS closing_date
FROM (SELECT *,
             if(currency = 'MXN', 17.2333, 1)::DOUBLE AS at_run,
             if(currency = 'MXN', nullif(fx, 0), 1) AS at_closing,
             (2023 - year(firstpaymentdate)) * 12 + 11 - month(firstpaymentdate)
                 + (30 - day(firstpaymentdate)) / 31 AS months
      FROM leaseparameters
      WHERE list_contains(['ACTIVE', 'BOOKED', 'CURRENT', 'TERMINATED'], status)
        AND NOT list_contains(['RESTRUCTURED', 'SPECIAL CONDITIONS'], status_detail)
        AND closingdate BETWEEN DATE '2017-12-31' AND DATE '2023-11-30') l
JOIN keymetrics k ON k.idlease = l.idleaseparameters AND k.deleted_at IS NULL
JOIN {{lease_scheduled_principal}} s ON s.idlease = l.idleaseparameters
LEFT JOIN {{lease_amounts_due}} d ON d.idleaseparameters = l.idleaseparameters
