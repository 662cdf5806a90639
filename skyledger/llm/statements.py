"""DuckDB reference SQL for two of the queries, used in tests to verify the Spark results."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER onward AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 5, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

QUALITY_VERDICTS_SQL = r"""
WITH parsed AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parsed
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), twice AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM twice, range(3) steps(step) GROUP BY doc_id
), counted AS (
    SELECT doc_id, host, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM parsed LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS host_documents, count(*) FILTER (base_failed) AS host_failures
    FROM counted WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT avg(host_failures / host_documents) AS mean, var_pop(host_failures / host_documents) AS spread,
        avg(1 / host_documents) AS noise
    FROM hosts
), beta AS (
    SELECT mean, 1 / least(1, greatest(0.001, CASE
        WHEN mean > 0 AND mean < 1 AND noise < 1 THEN (spread / (mean * (1 - mean)) - noise) / (1 - noise) ELSE 0
    END)) - 1 AS strength
    FROM moments
), rated AS (
    SELECT hosts.*, (host_failures + mean * strength) / (host_documents + strength) AS host_rate FROM hosts, beta
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND NOT coalesce(host_rate > 0.5, false) AS kept,
    host, host_documents, host_failures, host_rate, coalesce(host_rate > 0.5, false) AS host_rejected
FROM counted LEFT JOIN rated USING (host)
"""
