-- Each industry's daily returns by month of the year and by weekday.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
), returns AS (
    SELECT symbol, trade_date,
           close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS ret
    FROM bars
    QUALIFY ret IS NOT NULL
), companies AS (
    SELECT * FROM stock_metadata
    WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY meta_id DESC) = 1
), slotted AS (
    SELECT industry, ret, unnest(['month', 'weekday']) AS grain,
           unnest([month(trade_date), isodow(trade_date)])::INT AS slot
    FROM returns LEFT JOIN companies USING (symbol)
)
SELECT industry, grain, slot, count(*) AS n_returns, avg(ret) AS mean_ret,
       median(ret) AS median_ret, count(*) FILTER (ret > 0) / count(*) AS up_share
FROM slotted
GROUP BY 1, 2, 3
