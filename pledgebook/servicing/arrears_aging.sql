SELECT lease_id, funder, currency, count(*) FILTER (is_open) AS open_instalments,
       coalesce(sum(open_amount) FILTER (is_open AND days_late BETWEEN 0 AND 30), 0) AS due_0_30,
       coalesce(sum(open_amount) FILTER (is_open AND days_late BETWEEN 31 AND 60), 0) AS due_31_60,
       coalesce(sum(open_amount) FILTER (is_open AND days_late BETWEEN 61 AND 90), 0) AS due_61_90,
       coalesce(sum(open_amount) FILTER (is_open AND days_late > 90), 0) AS due_over_90,
       min(ddate) FILTER (is_open) AS oldest_due,
       coalesce(max(days_late) FILTER (is_open), 0) AS days_past_due
FROM (SELECT *, settled_on IS NULL AS is_open FROM {{instalment_settlement}})
JOIN leaseparameters ON idleaseparameters = lease_id
GROUP BY ALL
