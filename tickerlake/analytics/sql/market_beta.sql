-- Each stock-year's least-squares line on the mean return of all other stocks.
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
), paired AS (
    SELECT a.symbol, a.trade_date, a.ret,
           if(min(b.ret) = max(b.ret), min(b.ret), avg(b.ret)) AS market
    FROM clipped a JOIN clipped b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
    GROUP BY 1, 2, 3
)
SELECT symbol, year(trade_date)::INT AS trade_year, count(*)::INT AS n_days,
       CASE WHEN min(market) < max(market) THEN regr_slope(ret, market) END AS beta,
       CASE WHEN min(market) < max(market) THEN regr_intercept(ret, market) END AS alpha,
       CASE WHEN min(market) < max(market) AND min(ret) < max(ret) THEN corr(ret, market) END
           AS correlation
FROM paired
GROUP BY 1, 2
HAVING count(*) >= 30
