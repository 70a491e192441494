-- The prices with the year that names their folder.
SELECT *, year(trade_date)::INT AS trade_year FROM daily_prices
