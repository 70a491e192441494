-- The prices under their published column names.
SELECT * RENAME (
    trade_date AS "Date", symbol AS Symbol, series AS Series, prev_close AS PrevClose,
    open_price AS "Open", high_price AS High, low_price AS Low, last_price AS "Last",
    close_price AS "Close", vwap AS VWAP, volume AS Volume, turnover AS Turnover, trades AS Trades,
    deliverable_volume AS DeliverableVolume, pct_deliverable AS PercentDeliverable
)
FROM daily_prices
