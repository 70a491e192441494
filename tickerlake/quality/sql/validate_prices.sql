-- The price rows that break a rule, with every rule that they break.
WITH checked AS (
    SELECT row_id, symbol, trade_date, list_filter([
        CASE WHEN trade_date IS NULL OR symbol IS NULL OR symbol = '' THEN 'missing_key' END,
        CASE WHEN close_price IS NULL THEN 'missing_close' END,
        CASE WHEN prev_close <= 0 OR open_price <= 0 OR high_price <= 0 OR low_price <= 0
               OR last_price <= 0 OR close_price <= 0 OR vwap <= 0 THEN 'non_positive_price' END,
        CASE WHEN high_price < low_price THEN 'high_below_low' END,
        CASE WHEN open_price > high_price OR open_price < low_price
               OR close_price > high_price OR close_price < low_price THEN 'outside_range' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN deliverable_volume > volume THEN 'delivery_above_volume' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM daily_prices
)
SELECT *, count(*) AS copies FROM checked WHERE len(reasons) > 0 GROUP BY ALL
