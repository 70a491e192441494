-- The number of history rows per industry and year.
SELECT industry, year(trade_date)::INT AS trade_year, count(*) AS n_rows
FROM daily_prices JOIN stock_metadata USING (symbol)
GROUP BY ALL
