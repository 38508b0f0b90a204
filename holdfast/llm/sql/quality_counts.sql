WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n
    FROM (SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1), range(3) shifts (shift)
    GROUP BY doc_id
), duplicates AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates.n, 0) AS n_dup_lines,
       coalesce(repeats.n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN duplicates USING (doc_id)
