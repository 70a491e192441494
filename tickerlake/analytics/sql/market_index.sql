-- An equal-weighted index of clipped returns, with each day's breadth.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
), returns AS (
    SELECT symbol, trade_date,
           close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS ret
    FROM bars
    QUALIFY ret IS NOT NULL
), clipped AS (
    SELECT symbol, trade_date, greatest(-0.2, least(0.2, ret)) AS ret FROM returns
)
SELECT trade_date, count(*) AS n_stocks, count(*) FILTER (ret > 0) AS n_up,
       count(*) FILTER (ret < 0) AS n_down, count(*) FILTER (ret = 0) AS n_flat,
       avg(ret) AS market_ret, stddev_pop(ret) AS dispersion,
       1000 * product(1 + avg(ret)) OVER (ORDER BY trade_date) AS index_level
FROM clipped
GROUP BY trade_date
