-- Each message once, with its company's details, in published form.
SELECT message_id, meta_id, trade_date AS "Date", year(trade_date)::INT AS "Year",
       p.symbol AS Symbol, company_name AS CompanyName, industry AS Industry,
       isin_code AS ISINCode, p.series AS Series, prev_close::FLOAT AS PrevClose,
       open_price::FLOAT AS "Open", high_price::FLOAT AS High, low_price::FLOAT AS Low,
       last_price::FLOAT AS "Last", close_price::FLOAT AS "Close", vwap::FLOAT AS VWAP,
       TRY_CAST(volume AS INT) AS Volume, turnover::FLOAT AS Turnover, trades::FLOAT AS Trades,
       deliverable_volume::FLOAT AS DeliverableVolume,
       pct_deliverable::FLOAT AS PercentDeliverable
FROM (SELECT DISTINCT * FROM price_feed) p JOIN stock_metadata m ON p.symbol = m.symbol
