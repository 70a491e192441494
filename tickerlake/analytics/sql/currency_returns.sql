-- Each stock-year's return in each foreign currency.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
), quotes AS (
    SELECT * FROM fx_rates
    WHERE rate > 0
    QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY quote_id DESC) = 1
), wanted AS (
    SELECT *, unnest((SELECT list(DISTINCT currency) FROM quotes)) AS currency FROM bars
)
SELECT symbol, year(trade_date)::INT AS trade_year, b.currency,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       arg_max(close_price, trade_date) / arg_min(close_price, trade_date) - 1 AS home_ret,
       arg_min(rate, trade_date) / arg_max(rate, trade_date) - 1 AS currency_ret,
       (1 + home_ret) * (1 + currency_ret) - 1 AS foreign_ret
FROM wanted b ASOF JOIN quotes q ON b.currency = q.currency AND trade_date >= rate_date
GROUP BY 1, 2, 3
HAVING count(*) >= 2
