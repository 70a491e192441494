-- The 20 symbols with an earlier stretch most like the longest history's latest.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
), moves AS (
    SELECT symbol, trade_date, close_price / lag(close_price) OVER w - 1 AS ret,
           lead(close_price, 20) OVER w / close_price - 1 AS next_ret
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), stretches AS (
    SELECT symbol, min(trade_date) OVER w AS start_date, trade_date AS end_date, next_ret,
           list(ret) OVER w AS rets
    FROM moves
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
    QUALIFY count(ret) OVER w = 20 AND min(ret) OVER w < max(ret) OVER w
), chosen AS (
    SELECT * FROM stretches
    WHERE symbol = (SELECT symbol FROM bars GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)
    ORDER BY end_date DESC LIMIT 1
), scored AS (
    SELECT symbol, end_date, corr(x, y) AS similarity, next_ret
    FROM (
        SELECT s.symbol, s.end_date, s.next_ret, unnest(s.rets) AS x, unnest(t.rets) AS y
        FROM stretches s JOIN chosen t ON s.end_date < t.start_date
    )
    GROUP BY symbol, end_date, next_ret
), best AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY similarity DESC, end_date) = 1
)
SELECT row_number() OVER (ORDER BY similarity DESC, symbol)::INT AS place, *
FROM best
QUALIFY place <= 20
