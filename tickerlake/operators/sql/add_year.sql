-- The prices with their calendar year.
SELECT *, year(trade_date)::INT AS trade_year FROM daily_prices
