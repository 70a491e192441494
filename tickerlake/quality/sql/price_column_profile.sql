-- Counts and extremes of each numeric column, per year.
WITH cells AS (
    SELECT year(trade_date)::INT AS trade_year, symbol, column_name, value,
           CASE WHEN column_name = 'volume' THEN exact_volume END AS exact_volume
    FROM (SELECT *, volume AS exact_volume FROM daily_prices)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        prev_close, open_price, high_price, low_price, last_price, close_price, vwap, volume,
        turnover, trades, deliverable_volume, pct_deliverable
    ))
)
SELECT trade_year, column_name, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (value = 0) AS n_zero, count(*) FILTER (value < 0) AS n_negative,
       count(DISTINCT (value, exact_volume)) FILTER (value IS NOT NULL) AS n_distinct,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM cells
GROUP BY ALL
