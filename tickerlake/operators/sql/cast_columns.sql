-- The price fields in 32-bit types.
SELECT trade_date, symbol, series,
       prev_close::FLOAT AS prev_close,
       open_price::FLOAT AS open_price,
       high_price::FLOAT AS high_price,
       low_price::FLOAT AS low_price,
       last_price::FLOAT AS last_price,
       close_price::FLOAT AS close_price,
       vwap::FLOAT AS vwap,
       TRY_CAST(volume AS INT) AS volume,
       turnover::FLOAT AS turnover,
       trades::FLOAT AS trades,
       deliverable_volume::FLOAT AS deliverable_volume,
       pct_deliverable::FLOAT AS pct_deliverable
FROM daily_prices
