-- DuckDB has no CRC-32, so the checksum column is left out.
WITH placed AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size,
           ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 8
               // (2 * sum(size) OVER ()))::INT AS shard
    FROM documents
)
SELECT doc_id, size, 'bytes' AS law, shard,
       row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot, NULL::INT AS grown_shard
FROM placed
