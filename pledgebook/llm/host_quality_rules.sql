WITH judged AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 30 * n_lines
               OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words AS rule_failed
    FROM {{text_measures}} JOIN documents USING (doc_id)
), hosts AS (
    SELECT source, count(*)::DOUBLE AS n, count_if(rule_failed)::DOUBLE AS failed,
           sum(count_if(rule_failed)) OVER () / sum(count(*)) OVER () AS mean
    FROM judged WHERE source IS NOT NULL GROUP BY source
), spread AS (
    SELECT (sum(n * (failed / n - mean) ^ 2 / nullif(mean * (1 - mean), 0)) - (count(*) - 1))
               / nullif(sum(n) - sum(n * n) / sum(n) - (count(*) - 1), 0) AS correlation
    FROM hosts
), rates AS (
    SELECT source,
           if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS prior,
           (failed + mean * prior) / (n + prior) AS rate
    FROM hosts, spread
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT coalesce(rate > 0.5, false) AS kept, rule_failed,
       rate AS host_failure_rate, coalesce(rate > 0.5, false) AS host_blocked
FROM judged LEFT JOIN rates USING (source)
