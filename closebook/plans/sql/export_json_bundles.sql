-- What comes back from an export is the ledger itself.
SELECT * FROM ledger
