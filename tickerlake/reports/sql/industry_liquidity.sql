-- Each industry's monthly turnover, trade size and delivered share.
WITH standing AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND series IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, series, trade_date ORDER BY row_id DESC) = 1
), companies AS (
    SELECT * FROM stock_metadata
    WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY meta_id DESC) = 1
), months AS (
    SELECT industry, date_trunc('month', trade_date)::DATE AS month_start,
           count(DISTINCT symbol) AS n_symbols, sum(turnover) AS total_turnover,
           sum(turnover) FILTER (trades > 0) / sum(trades) FILTER (trades > 0) AS avg_trade_value,
           sum(deliverable_volume) FILTER (deliverable_volume BETWEEN 0 AND volume)
               / sum(volume) FILTER (deliverable_volume BETWEEN 0 AND volume) AS delivered_share
    FROM standing LEFT JOIN companies USING (symbol)
    WHERE volume > 0 AND turnover > 0
    GROUP BY 1, 2
)
SELECT industry, month_start, n_symbols, total_turnover,
       total_turnover / sum(total_turnover) OVER (PARTITION BY month_start) AS turnover_share,
       avg_trade_value, delivered_share
FROM months
