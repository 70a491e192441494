-- Each series' newest quote among the messages received by the end of each day.
WITH days AS (
    SELECT unnest(
        generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY)
    )::DATE AS known_on
    FROM price_feed
)
SELECT symbol, series, known_on, message_id, trade_date, close_price,
       (known_on - trade_date)::INT AS age_days
FROM price_feed JOIN days ON received_at::DATE <= known_on
WHERE symbol IS NOT NULL AND series IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
QUALIFY row_number() OVER (
    PARTITION BY symbol, series, known_on ORDER BY trade_date DESC, message_id DESC
) = 1
