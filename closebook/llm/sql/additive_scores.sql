-- Each document's log probability under the word counts of the training documents, plus 0.1 each.
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
           unnest(list_append(lowered, '')) AS token
    FROM document_words
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
       (SELECT coalesce(sum(uses), 0)::BIGINT FROM counts) AS train_tokens,
       fsum(log10((coalesce(uses, 0) + 0.1)
                  / (SELECT coalesce(sum(uses), 0) + 0.1 * (count(*) + 1) FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
