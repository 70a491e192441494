-- The five earlier stock-years nearest to the latest year's best.
WITH years AS (
    SELECT symbol, year(trade_date)::INT AS trade_year,
           first(open_price ORDER BY trade_date, row_id) FILTER (open_price > 0) AS opening,
           last(close_price ORDER BY trade_date, row_id) FILTER (close_price > 0) / opening - 1
               AS ret,
           (max(high_price) FILTER (high_price > 0) - min(low_price) FILTER (low_price > 0))
               / opening AS swing
    FROM daily_prices
    WHERE trade_date IS NOT NULL AND symbol IN (SELECT symbol FROM stock_metadata)
    GROUP BY 1, 2
), shapes AS (
    SELECT * FROM years WHERE ret IS NOT NULL AND swing IS NOT NULL
), chosen AS (
    SELECT * FROM shapes ORDER BY trade_year DESC, ret DESC, symbol LIMIT 1
), candidates AS (
    SELECT t.symbol AS target_symbol, t.trade_year AS target_year, c.symbol, c.trade_year, c.ret,
           c.swing, (c.ret - t.ret) ** 2 + (c.swing - t.swing) ** 2 AS distance, n.ret AS next_ret
    FROM shapes c JOIN chosen t ON c.trade_year < t.trade_year
    LEFT JOIN shapes n ON n.symbol = c.symbol AND n.trade_year = c.trade_year + 1
)
SELECT row_number() OVER (ORDER BY distance, symbol, trade_year)::INT AS place, *
FROM candidates
QUALIFY place <= 5
