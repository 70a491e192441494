-- The groups of stocks joined by chains of correlations above 0.7, from all pairs.
WITH RECURSIVE bars AS (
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
), pairs AS (
    SELECT a.symbol, b.symbol AS peer, count(*)::INT AS n_days,
           corr(a.ret, b.ret) AS correlation
    FROM clipped a JOIN clipped b
      ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
    GROUP BY ALL
    HAVING count(*) >= 60 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)
), links AS (
    SELECT symbol, peer FROM pairs WHERE correlation > 0.7
), reached AS (
    SELECT symbol, symbol AS other FROM clipped GROUP BY symbol HAVING count(*) >= 60
    UNION
    SELECT r.symbol, l.peer FROM reached r JOIN links l ON r.other = l.symbol
)
SELECT symbol, (SELECT count(*) FROM links WHERE links.symbol = r.symbol) AS n_links,
       min(other) AS group_symbol, count(*) AS group_size
FROM reached r
GROUP BY symbol
