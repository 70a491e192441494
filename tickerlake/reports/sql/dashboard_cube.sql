-- Totals of the dated history for market, industries and stocks, per year and overall.
WITH history AS (
    SELECT p.*, m.industry
    FROM daily_prices p JOIN stock_metadata m ON p.symbol = m.symbol
    WHERE trade_date IS NOT NULL
)
SELECT CASE grouping(industry, symbol) WHEN 3 THEN 'market' WHEN 1 THEN 'industry' ELSE 'stock' END
           || CASE grouping(trade_year) WHEN 0 THEN '_year' ELSE '' END AS grain,
       industry, symbol, trade_year, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
       sum(volume)::BIGINT AS total_volume, sum(turnover) AS total_turnover,
       avg(close_price) AS avg_close, max(close_price) AS max_close
FROM (SELECT *, year(trade_date)::INT AS trade_year FROM history)
GROUP BY ROLLUP (industry, symbol), ROLLUP (trade_year)
HAVING count(*) > 0
