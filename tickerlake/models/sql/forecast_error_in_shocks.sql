-- Each year's errors, in and outside market-wide events, of a line fitted on earlier years.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
), returns AS (
    SELECT symbol, trade_date,
           close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS ret
    FROM bars
    QUALIFY ret IS NOT NULL
), clipped AS (
    SELECT symbol, trade_date, greatest(-0.2, least(0.2, ret)) AS ret FROM returns
), cases AS (
    SELECT year(trade_date)::INT AS trade_year, ret AS y,
           lag(ret) OVER (PARTITION BY symbol ORDER BY trade_date) AS x,
           EXISTS (
               SELECT 1 FROM market_events
               WHERE industry IS NULL
                 AND trade_date BETWEEN start_date AND coalesce(end_date, trade_date)
           ) AS in_event
    FROM clipped
    QUALIFY x IS NOT NULL
), lines AS (
    SELECT t.trade_year, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM (SELECT DISTINCT trade_year FROM cases) t JOIN cases c ON c.trade_year < t.trade_year
    GROUP BY 1
    HAVING count(*) >= 100 AND min(x) < max(x)
)
SELECT trade_year, in_event, count(*) AS n_cases, slope, intercept,
       sqrt(avg((y - intercept - slope * x) ** 2)) AS model_error, sqrt(avg(y * y)) AS naive_error
FROM cases JOIN lines USING (trade_year)
GROUP BY trade_year, in_event, slope, intercept
