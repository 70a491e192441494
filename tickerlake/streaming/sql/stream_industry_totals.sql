-- Each industry's totals per trading day, from the standing messages.
WITH standing AS (
    SELECT * FROM price_feed
    WHERE symbol IS NOT NULL AND series IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, series, trade_date ORDER BY message_id DESC) = 1
), companies AS (
    SELECT * FROM stock_metadata
    WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY meta_id DESC) = 1
)
SELECT industry, trade_date, count(*) AS n_quotes, count(DISTINCT symbol) AS n_symbols,
       sum(volume)::BIGINT AS total_volume, sum(turnover) AS total_turnover,
       count(*) FILTER (close_price > prev_close AND prev_close > 0) AS n_up,
       count(*) FILTER (close_price < prev_close AND close_price > 0) AS n_down
FROM standing LEFT JOIN companies USING (symbol)
GROUP BY 1, 2
