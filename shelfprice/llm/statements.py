"""DuckDB reference queries for the corpus jobs whose output can be expressed in SQL."""

RULE_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text FROM documents
), split AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place, word, word = lag(word) OVER own AS echoes,
           list(word) OVER (own ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT *, len(eight) = 8 AND count(*) OVER (PARTITION BY doc_id, eight) > 1 AS starts_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN 7 PRECEDING AND CURRENT ROW
           ) AS in_repeat
    FROM repeated
), counted AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
           count(*) FILTER (in_repeat) AS n_repeat_words, count(*) FILTER (echoes) AS n_echoes,
           count(*) FILTER (NOT regexp_matches(word, '\pL')) AS n_letterless
    FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 3 * n_words AND 12 * n_words
           AND 10 * n_symbols <= n_words
           AND 5 * n_dup_lines <= 2 * len(lines)
           AND 2 * len(regexp_extract_all(text, '\p{Lu}')) <= word_chars
           AND 2 * n_letterless <= n_words
           AND 4 * n_echoes <= n_words AS kept
FROM split JOIN counted USING (doc_id)
"""
