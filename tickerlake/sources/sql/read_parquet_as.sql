-- The prices in the names and types of a repaired file.
SELECT trade_date AS "Date", symbol AS Symbol, series AS Series,
       prev_close::FLOAT AS Prev_Close,
       open_price::FLOAT AS "Open",
       high_price::FLOAT AS High,
       low_price::FLOAT AS Low,
       last_price::FLOAT AS "Last",
       close_price::FLOAT AS "Close",
       vwap::FLOAT AS VWAP,
       TRY_CAST(volume AS INT) AS Volume,
       turnover::FLOAT AS Turnover,
       trades::FLOAT AS Trades,
       deliverable_volume::FLOAT AS Deliverable_Volume,
       pct_deliverable::FLOAT AS _Deliverable
FROM daily_prices
