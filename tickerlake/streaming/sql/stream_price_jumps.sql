-- Standing closes that moved by over 5% from a close at most seven days before.
WITH standing AS (
    SELECT * FROM price_feed
    WHERE symbol IS NOT NULL AND series IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, series, trade_date ORDER BY message_id DESC) = 1
)
SELECT symbol, series, trade_date, message_id, close_price, lag(trade_date) OVER w AS earlier_date,
       lag(close_price) OVER w AS earlier_close, close_price / lag(close_price) OVER w - 1 AS ret
FROM standing
WINDOW w AS (PARTITION BY symbol, series ORDER BY trade_date)
QUALIFY trade_date - earlier_date <= 7 AND round(abs(ret), 9) > 0.05
