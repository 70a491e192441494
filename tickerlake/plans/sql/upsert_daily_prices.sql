-- The standing prices after each key's newest message has replaced its stored row.
WITH stored_rows AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND series IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, series, trade_date ORDER BY row_id DESC) = 1
), messages AS (
    SELECT * FROM price_feed
    WHERE symbol IS NOT NULL AND series IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, series, trade_date ORDER BY message_id DESC) = 1
)
SELECT m.* EXCLUDE (message_id, received_at), m.message_id,
       CASE
           WHEN s.row_id IS NULL THEN 'inserted'
           WHEN m.prev_close IS NOT DISTINCT FROM s.prev_close
            AND m.open_price IS NOT DISTINCT FROM s.open_price
            AND m.high_price IS NOT DISTINCT FROM s.high_price
            AND m.low_price IS NOT DISTINCT FROM s.low_price
            AND m.last_price IS NOT DISTINCT FROM s.last_price
            AND m.close_price IS NOT DISTINCT FROM s.close_price
            AND m.vwap IS NOT DISTINCT FROM s.vwap
            AND m.volume IS NOT DISTINCT FROM s.volume
            AND m.turnover IS NOT DISTINCT FROM s.turnover
            AND m.trades IS NOT DISTINCT FROM s.trades
            AND m.deliverable_volume IS NOT DISTINCT FROM s.deliverable_volume
            AND m.pct_deliverable IS NOT DISTINCT FROM s.pct_deliverable THEN 'unchanged'
           ELSE 'updated'
       END AS outcome
FROM messages m LEFT JOIN stored_rows s USING (symbol, series, trade_date)
UNION ALL
SELECT s.* EXCLUDE (row_id), NULL, 'kept'
FROM stored_rows s ANTI JOIN messages USING (symbol, series, trade_date)
