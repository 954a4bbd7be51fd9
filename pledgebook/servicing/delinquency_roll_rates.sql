SELECT month_end, from_bucket, to_bucket, count(*) AS leases,
       count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_bucket) AS roll_rate
FROM {{bucket_moves}}
GROUP BY month_end, from_bucket, to_bucket
