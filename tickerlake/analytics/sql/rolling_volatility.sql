-- Annualised volatility over 20 and 60 bars, and a band around the last 20 closes.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
), moves AS (
    SELECT *, row_number() OVER w AS bar_no, ln(close_price / lag(close_price) OVER w) AS log_ret
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date,
       CASE WHEN bar_no > 20 THEN stddev_samp(log_ret) OVER (w ROWS 19 PRECEDING) * sqrt(252) END
           AS volatility_20,
       CASE WHEN bar_no > 60 THEN stddev_samp(log_ret) OVER (w ROWS 59 PRECEDING) * sqrt(252) END
           AS volatility_60,
       CASE WHEN bar_no >= 20 THEN avg(close_price) OVER (w ROWS 19 PRECEDING)
           - 2 * stddev_pop(close_price) OVER (w ROWS 19 PRECEDING) END AS band_low,
       CASE WHEN bar_no >= 20 THEN avg(close_price) OVER (w ROWS 19 PRECEDING)
           + 2 * stddev_pop(close_price) OVER (w ROWS 19 PRECEDING) END AS band_high
FROM moves
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
