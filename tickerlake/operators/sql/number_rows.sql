-- Each symbol's price rows, numbered by date and order of loading.
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date NULLS FIRST, row_id) AS row_no
FROM daily_prices
