-- Each stock-year's figures, from the stored prices with the feed laid over them.
WITH versions AS (
    SELECT * EXCLUDE (row_id), [0, row_id] AS recency FROM daily_prices
    UNION ALL
    SELECT * EXCLUDE (message_id, received_at), [1, message_id] FROM price_feed
), standing AS (
    SELECT * FROM versions
    WHERE symbol IS NOT NULL AND series IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, series, trade_date ORDER BY recency DESC) = 1
)
SELECT symbol, year(trade_date)::INT AS trade_year, count(DISTINCT trade_date) AS n_days,
       first(open_price ORDER BY trade_date, series) FILTER (open_price > 0) AS first_open,
       last(close_price ORDER BY trade_date, series) FILTER (close_price > 0) AS last_close,
       max(high_price) FILTER (high_price > 0) AS highest,
       min(low_price) FILTER (low_price > 0) AS lowest,
       sum(volume)::BIGINT AS total_volume, last_close / first_open - 1 AS ret
FROM standing
GROUP BY 1, 2
