-- Holding a stock only while its 50-bar average is above its 200-bar one, per stock and year.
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
    SELECT b.symbol, trade_date, b.close_price * coalesce(product(step), 1) AS close_price
    FROM bars b LEFT JOIN factors f ON b.symbol = f.symbol AND ex_date > trade_date
    GROUP BY b.symbol, trade_date, b.close_price
), positions AS (
    SELECT symbol, trade_date,
           greatest(0.8, least(1.2, close_price / lag(close_price) OVER w)) AS growth,
           avg(close_price) OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
               - avg(close_price) OVER (w ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING)
               > 0.000001 AS is_held
    FROM adjusted
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY row_number() OVER w > 200
), days AS (
    SELECT *,
           is_held <> lag(is_held, 1, false) OVER (PARTITION BY symbol ORDER BY trade_date)
               AS traded
    FROM positions
)
SELECT symbol, year(trade_date)::INT AS trade_year, count(*) AS n_bars,
       count(*) FILTER (is_held) AS n_bars_held, count(*) FILTER (traded) AS n_trades,
       product(if(is_held, growth, 1) * if(traded, 0.999, 1)) - 1 AS strategy_ret,
       product(growth) - 1 AS holding_ret
FROM days
GROUP BY 1, 2
