-- The counts behind the base quality rule.
WITH windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, window_words) AS uses
    FROM (SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
                 unnest([words[p:p + 4] FOR p IN range(1, len(words) - 3)]) AS window_words
          FROM document_words)
), repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM windows WHERE uses > 1)
    GROUP BY doc_id
), lined AS (
    SELECT *, [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
              AS worded_lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(worded_lines) - len(list_distinct(worded_lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)
