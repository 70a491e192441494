-- The newest message of each symbol, series and day.
SELECT * EXCLUDE (message_id, received_at), message_id,
       count(DISTINCT message_id) OVER same_key AS n_versions
FROM price_feed
WHERE symbol IS NOT NULL AND series IS NOT NULL AND trade_date IS NOT NULL
WINDOW same_key AS (PARTITION BY symbol, series, trade_date)
QUALIFY row_number() OVER (same_key ORDER BY message_id DESC) = 1
