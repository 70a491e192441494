-- Each bar's return since the previous bar, since its opening and since the first bar.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
)
SELECT symbol, trade_date, close_price, (trade_date - lag(trade_date) OVER w)::INT AS gap_days,
       close_price / lag(close_price) OVER w - 1 AS ret,
       ln(close_price / lag(close_price) OVER w) AS log_ret,
       CASE WHEN open_price > 0 THEN close_price / open_price - 1 END AS intraday_ret,
       close_price / first_value(close_price) OVER w - 1 AS total_ret
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
