-- Each close times the factors of all later splits, bonus issues and dividends.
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
)
SELECT b.symbol, trade_date, close_price, coalesce(product(step), 1) AS factor,
       count(step)::INT AS n_actions, close_price * factor AS adjusted_close
FROM bars b LEFT JOIN factors f ON b.symbol = f.symbol AND ex_date > trade_date
GROUP BY 1, 2, 3
