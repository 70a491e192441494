-- Volatility, reward for risk and the worst 5% of days, per stock and year.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
), returns AS (
    SELECT symbol, trade_date,
           close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS ret
    FROM bars
    QUALIFY ret IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (y ORDER BY ret) <= ceil(count(*) OVER y / 20) AS in_tail
    FROM returns
    WINDOW y AS (PARTITION BY symbol, year(trade_date))
)
SELECT symbol, year(trade_date)::INT AS trade_year, count(*)::INT AS n_returns,
       stddev_samp(ret) * sqrt(252) AS volatility,
       CASE WHEN min(ret) < max(ret) THEN 252 * avg(ret) / volatility END AS reward_to_risk,
       -max(ret) FILTER (in_tail) AS var_95, -avg(ret) FILTER (in_tail) AS shortfall_95
FROM ranked
GROUP BY 1, 2
HAVING count(*) >= 20
