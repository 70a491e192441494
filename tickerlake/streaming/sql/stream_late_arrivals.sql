-- Rows, messages, and keyless and late messages in each seven-day window.
WITH windowed AS (
    SELECT *, received_at::DATE - unnest(range(7))::INT AS window_start,
           received_at::DATE - trade_date AS delay
    FROM price_feed
)
SELECT window_start, count(*) AS n_rows, count(DISTINCT message_id) AS n_messages,
       count(DISTINCT message_id) FILTER (symbol IS NULL OR series IS NULL OR trade_date IS NULL)
           AS n_keyless,
       count(DISTINCT message_id) FILTER (delay > 1) AS n_late, max(delay)::INT AS max_delay_days
FROM windowed
GROUP BY window_start
