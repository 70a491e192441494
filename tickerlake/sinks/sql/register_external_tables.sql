-- The number of rows of each stored table that has any.
WITH all_rows (table_name) AS (
    SELECT 'daily_prices' FROM daily_prices
    UNION ALL SELECT 'price_feed' FROM price_feed
    UNION ALL SELECT 'stock_metadata' FROM stock_metadata
    UNION ALL SELECT 'dataset_archives' FROM dataset_archives
    UNION ALL SELECT 'landing_files' FROM landing_files
    UNION ALL SELECT 'lake_objects' FROM lake_objects
    UNION ALL SELECT 'symbol_changes' FROM symbol_changes
    UNION ALL SELECT 'corporate_actions' FROM corporate_actions
    UNION ALL SELECT 'market_holidays' FROM market_holidays
    UNION ALL SELECT 'market_events' FROM market_events
    UNION ALL SELECT 'fx_rates' FROM fx_rates
)
SELECT table_name, count(*) AS n_rows FROM all_rows GROUP BY table_name
