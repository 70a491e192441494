-- What the metadata join does to each symbol of either table.
WITH counts AS (
    SELECT s.symbol,
           (SELECT count(*) FROM daily_prices WHERE symbol IS NOT DISTINCT FROM s.symbol)
               AS price_rows,
           (SELECT count(*) FROM stock_metadata WHERE symbol IS NOT DISTINCT FROM s.symbol)
               AS metadata_rows,
           translate(trim(s.symbol, ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS tidied
    FROM (SELECT symbol FROM daily_prices UNION SELECT symbol FROM stock_metadata) s
)
SELECT symbol, price_rows, metadata_rows,
       CASE WHEN symbol IS NULL THEN 0 ELSE price_rows * metadata_rows END AS history_rows,
       CASE WHEN symbol IS NULL THEN 'null_symbol' WHEN metadata_rows = 0 THEN 'no_metadata'
            WHEN price_rows = 0 THEN 'no_prices' WHEN metadata_rows > 1 THEN 'multiplied'
            ELSE 'matched' END AS status,
       (SELECT min(near.symbol) FROM counts near
        WHERE near.tidied = c.tidied AND near.metadata_rows > 0 AND c.metadata_rows = 0)
           AS near_symbol
FROM counts c
