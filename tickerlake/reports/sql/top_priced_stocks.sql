-- The ten known stocks with the highest close from 2000 to 2021.
WITH companies AS (
    SELECT * FROM stock_metadata
    WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY meta_id DESC) = 1
), peaks AS (
    SELECT symbol, max(close_price) AS peak_close,
           first(trade_date ORDER BY close_price DESC, trade_date) AS peak_date
    FROM daily_prices
    WHERE year(trade_date) BETWEEN 2000 AND 2021 AND close_price > 0
    GROUP BY symbol
)
SELECT row_number() OVER (ORDER BY peak_close DESC, symbol)::INT AS place,
       symbol, company_name, industry, peak_close, peak_date
FROM peaks JOIN companies USING (symbol)
QUALIFY place <= 10
