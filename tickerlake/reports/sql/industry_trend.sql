-- Each industry's mean yearly return per year and per five years, with its rank.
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
), eras AS (
    SELECT era_years, trade_year - trade_year % era_years AS era, industry,
           count(*) AS n_stock_years, avg(ret) AS mean_ret
    FROM (SELECT *, unnest([1, 5]) AS era_years FROM stock_years)
    GROUP BY ALL
)
SELECT *,
       CASE sign(round(mean_ret, 9)) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END
           AS direction,
       rank() OVER (PARTITION BY era_years, era ORDER BY round(mean_ret, 9) DESC)::INT AS place
FROM eras
