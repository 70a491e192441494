-- Each month's stocks in fifths by their last six months, and what they earned next.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
), months AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
           arg_max(close_price, trade_date) AS price
    FROM bars GROUP BY ALL
), entrants AS (
    SELECT m.symbol, m.month_start, a.price / b.price - 1 AS past_ret,
           m.price / a.price - 1 AS next_ret
    FROM months m
    JOIN months a ON a.symbol = m.symbol AND a.month_start = m.month_start - INTERVAL 1 MONTH
    JOIN months b ON b.symbol = m.symbol AND b.month_start = m.month_start - INTERVAL 7 MONTH
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY month_start) AS n,
           row_number() OVER (PARTITION BY month_start ORDER BY round(past_ret, 9), symbol) - 1 AS i
    FROM entrants
)
SELECT month_start, (5 * i // n + 1)::INT AS quintile, count(*) AS n_stocks,
       avg(past_ret) AS mean_past_ret, avg(next_ret) AS mean_next_ret,
       count(*) FILTER (next_ret > 0) AS n_gainers
FROM ranked
WHERE n >= 5
GROUP BY 1, 2
