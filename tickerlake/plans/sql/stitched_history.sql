-- Each loaded row under its company's current symbol, numbered across all its names.
WITH RECURSIVE links AS (
    SELECT old_symbol, new_symbol FROM symbol_changes
    WHERE old_symbol <> new_symbol
    QUALIFY row_number() OVER (PARTITION BY old_symbol ORDER BY change_id DESC) = 1
), walks AS (
    SELECT old_symbol, new_symbol, 1 AS n_hops FROM links
    UNION ALL
    SELECT w.old_symbol, l.new_symbol, w.n_hops + 1
    FROM walks w JOIN links l ON w.new_symbol = l.old_symbol
    WHERE w.n_hops <= (SELECT count(*) FROM links)
), ends AS (
    SELECT * FROM walks WHERE new_symbol NOT IN (SELECT old_symbol FROM links)
), companies AS (
    SELECT * FROM stock_metadata
    WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY meta_id DESC) = 1
), renamed AS (
    SELECT DISTINCT row_id, coalesce(new_symbol, symbol) AS current_symbol, symbol AS traded_as,
           trade_date, series, close_price
    FROM daily_prices LEFT JOIN ends ON symbol = old_symbol
)
SELECT row_id, current_symbol, traded_as,
       row_number() OVER (
           PARTITION BY current_symbol ORDER BY trade_date NULLS FIRST, row_id
       )::INT AS row_no,
       trade_date, r.series, close_price, company_name, industry
FROM renamed r JOIN companies c ON current_symbol = c.symbol
