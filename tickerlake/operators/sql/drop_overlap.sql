-- The companies without the column that the prices have too.
SELECT * EXCLUDE (series) FROM stock_metadata
