-- Each year's three best and three worst stocks, beside their industry's mean.
WITH history AS (
    SELECT p.*, m.industry
    FROM daily_prices p JOIN stock_metadata m ON p.symbol = m.symbol
    WHERE trade_date IS NOT NULL
), stock_years AS (
    SELECT symbol, industry, year(trade_date)::INT AS trade_year,
           last(close_price ORDER BY trade_date, row_id) FILTER (close_price > 0)
           / first(open_price ORDER BY trade_date, row_id) FILTER (open_price > 0) - 1 AS ret
    FROM history
    GROUP BY 1, 2, 3
    HAVING ret IS NOT NULL
), sides AS (
    SELECT *, unnest(['top', 'bottom']) AS side
    FROM (
        SELECT *, avg(ret) OVER (PARTITION BY trade_year, industry) AS industry_ret FROM stock_years
    )
)
SELECT trade_year, side,
       row_number() OVER (
           PARTITION BY trade_year, side
           ORDER BY CASE side WHEN 'top' THEN -ret ELSE ret END, symbol, industry NULLS FIRST
       )::INT AS place,
       symbol, industry, ret, industry_ret, ret - industry_ret AS excess_ret
FROM sides
QUALIFY place <= 3
