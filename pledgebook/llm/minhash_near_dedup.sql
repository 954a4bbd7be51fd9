WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 2, least(len(words), 1)) + 1),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingles
    FROM texts
), postings AS (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM postings AS one JOIN postings AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n, other.n
    HAVING 100 * count(*) >= 85 * (one.n + other.n - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other_id) AS component_id,
       doc_id = min(other_id) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
