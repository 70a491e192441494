-- The values that 32-bit types damage, per year and column.
WITH cells AS (
    SELECT year(trade_date)::INT AS trade_year, symbol, column_name, value,
           CASE WHEN column_name = 'volume' THEN exact_volume END AS exact_volume
    FROM (SELECT *, volume AS exact_volume FROM daily_prices)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        prev_close, open_price, high_price, low_price, last_price, close_price, vwap, volume,
        turnover, trades, deliverable_volume, pct_deliverable
    ))
), errors AS (
    SELECT *, CASE WHEN column_name <> 'volume' THEN abs(value - value::FLOAT::DOUBLE) END AS loss,
           coalesce(loss > 0.005, exact_volume NOT BETWEEN -2147483648 AND 2147483647) AS damaged
    FROM cells
)
SELECT trade_year, column_name, count(value) AS n_values, count(*) FILTER (damaged) AS n_damaged,
       count(DISTINCT symbol) FILTER (damaged) AS n_symbols, max(loss) AS max_error
FROM errors
GROUP BY ALL
