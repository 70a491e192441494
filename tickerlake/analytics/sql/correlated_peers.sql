-- Each stock's three most correlated stocks of its industry, from all pairs.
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
), companies AS (
    SELECT * FROM stock_metadata
    WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY meta_id DESC) = 1
), members AS (
    SELECT clipped.*, industry FROM clipped JOIN companies USING (symbol)
), pairs AS (
    SELECT a.symbol, b.symbol AS peer, a.industry, count(*)::INT AS n_days,
           corr(a.ret, b.ret) AS correlation
    FROM members a JOIN members b
      ON a.trade_date = b.trade_date AND a.symbol <> b.symbol AND a.industry = b.industry
    GROUP BY ALL
    HAVING count(*) >= 60 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)
)
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer)::INT
           AS place,
       peer, industry, n_days, correlation
FROM pairs
QUALIFY place <= 3
