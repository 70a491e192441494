-- The last loaded row of each symbol, series and day, with its versions and copies.
SELECT * EXCLUDE (row_id), row_id,
       count(DISTINCT row_id) OVER same_key AS n_versions, count(*) OVER same_key AS n_rows
FROM daily_prices
WHERE symbol IS NOT NULL AND series IS NOT NULL AND trade_date IS NOT NULL
WINDOW same_key AS (PARTITION BY symbol, series, trade_date)
QUALIFY row_number() OVER (same_key ORDER BY row_id DESC) = 1
