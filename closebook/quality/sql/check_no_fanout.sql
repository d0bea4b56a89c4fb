-- Posted rows against the lines built from them.
SELECT *, expected_row_count = actual_row_count AS passed
FROM (SELECT (SELECT count(*) FROM posted_rows) AS expected_row_count,
             (SELECT count(*) FROM ledger_posted_eur) AS actual_row_count)
