-- Adjusted closes that move by a factor of over 1.4, as slips or lasting shifts.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
), factors AS (
    SELECT a.symbol, ex_date,
           CASE WHEN action_type IN ('split', 'bonus') AND share_ratio > 0 THEN 1 / share_ratio
                WHEN action_type = 'dividend' AND cash_amount > 0 AND cash_amount < close_price
                THEN 1 - cash_amount / close_price END AS step
    FROM (SELECT DISTINCT * FROM corporate_actions) a
    ASOF JOIN bars b ON a.symbol = b.symbol AND a.ex_date > b.trade_date
    WHERE ex_date <= (SELECT max(trade_date) FROM bars WHERE symbol = a.symbol)
), adjusted AS (
    SELECT b.symbol, trade_date, close_price, coalesce(product(step), 1) AS factor,
           count(step)::INT AS n_actions, close_price * factor AS adjusted_close
    FROM bars b LEFT JOIN factors f ON b.symbol = f.symbol AND ex_date > trade_date
    GROUP BY 1, 2, 3
), jumps AS (
    SELECT symbol, trade_date, lag(close_price) OVER w AS earlier_close, close_price,
           adjusted_close / lag(adjusted_close) OVER w AS adjusted_ratio,
           lead(adjusted_close) OVER w / lag(adjusted_close) OVER w AS across,
           CASE WHEN coalesce(adjusted_ratio, 1) BETWEEN 1 / 1.4 AND 1.4 THEN NULL
                WHEN across IS NULL THEN 'unconfirmed'
                WHEN across BETWEEN 1 / 1.4 AND 1.4 THEN 'slip'
                ELSE 'level_shift' END AS kind
    FROM adjusted
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), runs AS (
    SELECT *,
           count(*) FILTER (kind IS DISTINCT FROM 'slip') OVER (
               PARTITION BY symbol ORDER BY trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
    FROM jumps
)
SELECT * EXCLUDE (across, run)
FROM runs
QUALIFY kind IS NOT NULL
    AND row_number() OVER (PARTITION BY symbol, run ORDER BY trade_date) % 2 = 1
