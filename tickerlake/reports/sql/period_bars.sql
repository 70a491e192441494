-- Weekly, monthly and quarterly candles of each symbol and series.
WITH standing AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND series IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, series, trade_date ORDER BY row_id DESC) = 1
)
SELECT symbol, series, grain, date_trunc(grain, trade_date)::DATE AS period_start,
       count(*)::INT AS n_days,
       first(open_price ORDER BY trade_date) FILTER (open_price > 0) AS open_price,
       max(high_price) FILTER (high_price > 0) AS high_price,
       min(low_price) FILTER (low_price > 0) AS low_price,
       last(close_price ORDER BY trade_date) FILTER (close_price > 0) AS close_price,
       sum(volume) FILTER (volume > 0)::BIGINT AS volume,
       sum(turnover) FILTER (volume > 0 AND turnover > 0)
           / sum(volume) FILTER (volume > 0 AND turnover > 0) AS vwap
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM standing)
GROUP BY 1, 2, 3, 4
