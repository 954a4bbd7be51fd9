SELECT idleaseparameters, dmonth, ipmt, ppmt, pmt, vatkept, rv, is_residualvalue, is_initial, ddate,
       CASE WHEN (net > 0) IS NOT TRUE THEN ipmt
            WHEN net >= ipmt THEN 0
            ELSE ipmt - gross - tax END AS ipmt_due,
       CASE WHEN (net > 0) IS NOT TRUE OR net < ipmt THEN ppmt
            WHEN is_residualvalue = 0 THEN ppmt - (net - ipmt)
            ELSE ppmt END AS ppmt_due,
       CASE WHEN (tax > 0) IS NOT TRUE THEN vatkept
            WHEN tax >= vatkept THEN 0
            ELSE vatkept - tax END AS vat_due,
       CASE WHEN (net > 0) IS NOT TRUE THEN rv
            WHEN net >= rv THEN 0
            ELSE rv - gross - tax END AS rv_due
FROM (SELECT *, total_payment AS gross, total_payment_vat AS tax, gross - tax AS net
      FROM {{cashflow_payments}})
