-- Days with over five times the median volume of the 20 active days before.
WITH standing AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND series IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, series, trade_date ORDER BY row_id DESC) = 1
), days AS (
    SELECT symbol, trade_date, sum(volume)::BIGINT AS day_volume
    FROM standing WHERE volume > 0 GROUP BY ALL
)
SELECT *, median(day_volume::DOUBLE) OVER w AS usual_volume, day_volume / usual_volume AS multiple
FROM days
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND day_volume > 5 * usual_volume
