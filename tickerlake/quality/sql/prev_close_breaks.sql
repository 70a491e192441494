-- Standing rows whose previous close is not the close of the row before them.
WITH standing AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND series IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, series, trade_date ORDER BY row_id DESC) = 1
)
SELECT symbol, series, trade_date, lag(trade_date) OVER w AS earlier_date,
       lag(close_price) OVER w AS earlier_close, prev_close,
       prev_close - lag(close_price) OVER w AS difference
FROM standing
WINDOW w AS (PARTITION BY symbol, series ORDER BY trade_date)
QUALIFY abs(difference) > 0.005
