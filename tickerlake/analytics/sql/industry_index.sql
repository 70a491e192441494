-- An index per industry, weighted by market value.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
), returns AS (
    SELECT symbol, trade_date,
           close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS ret
    FROM bars
    QUALIFY ret IS NOT NULL
), clipped AS (
    SELECT symbol, trade_date, greatest(-0.2, least(0.2, ret)) AS ret FROM returns
), companies AS (
    SELECT * FROM stock_metadata
    WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY meta_id DESC) = 1
), days AS (
    SELECT industry, trade_date, count(*) AS n_stocks,
           sum(ret * market_cap) / sum(market_cap) AS industry_ret
    FROM clipped JOIN companies USING (symbol)
    WHERE industry IS NOT NULL AND market_cap > 0
      AND (listing_date IS NULL OR trade_date >= listing_date)
    GROUP BY ALL
)
SELECT *,
       1000 * product(1 + industry_ret) OVER (PARTITION BY industry ORDER BY trade_date)
           AS index_level
FROM days
