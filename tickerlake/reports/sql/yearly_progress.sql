-- Each stock's year in the history, and the change of its means since the year before.
WITH history AS (
    SELECT p.*, m.industry
    FROM daily_prices p JOIN stock_metadata m ON p.symbol = m.symbol
    WHERE trade_date IS NOT NULL
), years AS (
    SELECT symbol, industry, year(trade_date)::INT AS trade_year,
           count(DISTINCT trade_date) AS n_days,
           first(open_price ORDER BY trade_date, row_id) FILTER (open_price > 0) AS first_open,
           last(close_price ORDER BY trade_date, row_id) FILTER (close_price > 0) AS last_close,
           max(high_price) FILTER (high_price > 0) AS highest,
           min(low_price) FILTER (low_price > 0) AS lowest,
           sum(volume)::BIGINT AS total_volume, last_close / first_open - 1 AS ret,
           avg(close_price) FILTER (close_price > 0) AS avg_close,
           avg(vwap) FILTER (vwap > 0) AS avg_vwap, avg(volume) AS avg_volume
    FROM history
    GROUP BY 1, 2, 3
)
SELECT y.*, y.avg_close - b.avg_close AS change_close, y.avg_vwap - b.avg_vwap AS change_vwap,
       y.avg_volume - b.avg_volume AS change_volume
FROM years y LEFT JOIN years b
  ON y.symbol = b.symbol AND y.industry IS NOT DISTINCT FROM b.industry
 AND y.trade_year = b.trade_year + 1
