-- The prices, unchanged.
SELECT * FROM daily_prices
