-- Moving averages of the close, and where the 50-bar one crosses the 200-bar one.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
), averages AS (
    SELECT symbol, trade_date,
           CASE WHEN row_number() OVER w >= 20
                THEN avg(close_price) OVER (w ROWS 19 PRECEDING) END AS avg_20,
           CASE WHEN row_number() OVER w >= 50
                THEN avg(close_price) OVER (w ROWS 49 PRECEDING) END AS avg_50,
           CASE WHEN row_number() OVER w >= 200
                THEN avg(close_price) OVER (w ROWS 199 PRECEDING) END AS avg_200
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT * EXCLUDE (above),
       CASE WHEN above AND NOT lag(above) OVER w THEN 'up'
            WHEN NOT above AND lag(above) OVER w THEN 'down' END AS crossing
FROM (SELECT *, avg_50 - avg_200 > 0.000001 AS above FROM averages)
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
