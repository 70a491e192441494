-- Every run of bars below a symbol's record close.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
), marked AS (
    SELECT symbol, trade_date, close_price, row_number() OVER w AS bar_no,
           close_price < max(close_price) OVER w AS under_water
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), runs AS (
    SELECT symbol, min(bar_no) AS first_no, max(bar_no) AS last_no,
           min(close_price) AS trough_close,
           first(trade_date ORDER BY close_price, trade_date) AS trough_date
    FROM (
        SELECT *, bar_no - row_number() OVER (PARTITION BY symbol ORDER BY bar_no) AS run
        FROM marked WHERE under_water
    )
    GROUP BY symbol, run
)
SELECT r.symbol, peak.trade_date AS peak_date, peak.close_price AS peak_close, trough_date,
       trough_close, 1 - trough_close / peak.close_price AS depth,
       (last_no - first_no + 1)::INT AS n_bars, recovery.trade_date AS recovery_date
FROM runs r JOIN marked peak ON peak.symbol = r.symbol AND peak.bar_no = first_no - 1
LEFT JOIN marked recovery ON recovery.symbol = r.symbol AND recovery.bar_no = last_no + 1
