-- Each company's busiest day of each year.
WITH history AS (
    SELECT p.*, m.industry
    FROM daily_prices p JOIN stock_metadata m ON p.symbol = m.symbol
    WHERE trade_date IS NOT NULL
), companies AS (
    SELECT * FROM stock_metadata
    WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY meta_id DESC) = 1
), days AS (
    SELECT symbol, trade_date, sum(volume)::BIGINT AS volume
    FROM history WHERE volume IS NOT NULL GROUP BY ALL
)
SELECT symbol, year(trade_date)::INT AS trade_year, company_name,
       first(trade_date ORDER BY volume DESC, trade_date) AS busiest_date,
       max(volume) AS day_volume, sum(volume)::BIGINT AS year_volume, count(*) AS n_days
FROM days JOIN companies USING (symbol)
GROUP BY ALL
