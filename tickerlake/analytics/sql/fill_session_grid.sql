-- The latest close on or before each session of a symbol's life.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
), sessions AS (
    SELECT day, row_number() OVER (ORDER BY day) AS session_no
    FROM (
        SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE
               AS day
        FROM daily_prices
    )
    WHERE isodow(day) <= 5 AND day NOT IN (SELECT holiday_date FROM market_holidays)
), grid AS (
    SELECT symbol, day
    FROM (SELECT symbol, min(trade_date) AS born, max(trade_date) AS ended FROM bars GROUP BY 1)
    JOIN sessions ON day BETWEEN born AND ended
)
SELECT g.symbol, day AS session_date, close_price, trade_date AS source_date,
       trade_date < day AS carried
FROM grid g ASOF JOIN bars b ON g.symbol = b.symbol AND g.day >= b.trade_date
