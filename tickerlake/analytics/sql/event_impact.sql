-- How each event moved each stock that it touched.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
), companies AS (
    SELECT * FROM stock_metadata
    WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY meta_id DESC) = 1
), impacts AS (
    SELECT event_id, b.symbol,
           arg_max(close_price, trade_date) FILTER (trade_date < start_date) AS base_close,
           count(*) FILTER (trade_date >= start_date)::INT AS n_bars,
           arg_max(close_price, trade_date) / base_close - 1 AS event_ret,
           min(close_price) FILTER (trade_date >= start_date) / base_close - 1 AS worst_ret
    FROM bars b LEFT JOIN companies c ON b.symbol = c.symbol
    JOIN market_events e
      ON trade_date BETWEEN start_date - 10 AND coalesce(end_date, trade_date)
     AND (e.industry IS NULL OR e.industry = c.industry)
    GROUP BY 1, 2
)
SELECT *, event_ret - avg(event_ret) OVER (PARTITION BY event_id) AS excess_ret
FROM impacts
WHERE base_close IS NOT NULL AND n_bars > 0
