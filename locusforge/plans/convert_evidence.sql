-- The evidence table, unchanged.
SELECT * FROM regulome_evidence
