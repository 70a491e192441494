-- The history rebuilt in full from the loaded prices and each message once.
WITH all_rows AS (
    SELECT false AS from_feed, row_id AS sequence_no, * EXCLUDE (row_id) FROM daily_prices
    UNION ALL
    SELECT DISTINCT true, message_id, * EXCLUDE (message_id, received_at) FROM price_feed
)
SELECT row_number() OVER (
           PARTITION BY p.symbol ORDER BY trade_date NULLS FIRST, from_feed, sequence_no, meta_id
       )::INT AS Row_number,
       year(trade_date)::INT AS "Year", trade_date AS "Date",
       p.symbol AS Symbol, company_name AS CompanyName, industry AS Industry,
       isin_code AS ISINCode, p.series AS Series, prev_close::FLOAT AS PrevClose,
       open_price::FLOAT AS "Open", high_price::FLOAT AS High, low_price::FLOAT AS Low,
       last_price::FLOAT AS "Last", close_price::FLOAT AS "Close", vwap::FLOAT AS VWAP,
       TRY_CAST(volume AS INT) AS Volume, turnover::FLOAT AS Turnover, trades::FLOAT AS Trades,
       deliverable_volume::FLOAT AS DeliverableVolume,
       pct_deliverable::FLOAT AS PercentDeliverable
FROM all_rows p JOIN stock_metadata m ON p.symbol = m.symbol
