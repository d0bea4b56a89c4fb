-- Every document with its words, as written and with A to Z in lower case.
SELECT doc_id, coalesce(text, '') AS body,
       regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
       regexp_extract_all(
           translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS lowered
FROM documents
