-- Distinct rows of the published table.
SELECT DISTINCT * FROM activity_store
