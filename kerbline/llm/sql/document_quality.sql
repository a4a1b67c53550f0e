WITH parts AS (
    SELECT
        doc_id, source AS host, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT
        doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
        range(5) AS steps(step)
    GROUP BY doc_id
), judged AS (
    SELECT
        doc_id, host, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > word_chars OR 2 * n_dup_lines > len(lines) AS failed
    FROM parts LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT
        host, count(*) AS size, count(*) FILTER (failed) AS failures,
        sum(count(*) FILTER (failed)) OVER () / sum(count(*)) OVER () AS mean
    FROM judged WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT
        (sum(size * (failures / size - mean) ^ 2 / nullif(mean * (1 - mean), 0)) - count(*) + 1)
            / nullif(sum(size) - sum(size * size) / sum(size) - count(*) + 1, 0) AS correlation,
        CASE
            WHEN correlation IS NULL THEN 2
            WHEN correlation <= 0 THEN 1000
            ELSE least(greatest(1 / correlation - 1, 0), 1000)
        END AS worth
    FROM hosts
), rates AS (
    SELECT host, (failures + mean * worth) / (size + worth) AS rate FROM hosts, prior
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT failed AND coalesce(rate <= 0.5, true) AS kept, failed, host, rate AS host_failure_rate,
    coalesce(rate > 0.5, false) AS host_blocked
FROM judged LEFT JOIN rates USING (host)
