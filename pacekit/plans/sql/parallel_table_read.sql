-- Every stored row once.
SELECT * FROM activity_store
