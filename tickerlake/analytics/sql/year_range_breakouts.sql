-- Bars that close beyond every close of the 364 days before them.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
), ranges AS (
    SELECT b.symbol, b.trade_date, b.close_price, count(*)::INT AS n_earlier,
           max(e.close_price) AS highest, min(e.close_price) AS lowest,
           max({'level': e.close_price, 'day': e.trade_date}).day AS high_date,
           max({'level': -e.close_price, 'day': e.trade_date}).day AS low_date
    FROM bars b JOIN bars e
      ON b.symbol = e.symbol AND e.trade_date BETWEEN b.trade_date - 364 AND b.trade_date - 1
    GROUP BY 1, 2, 3
)
SELECT symbol, trade_date, if(close_price > highest, 'high', 'low') AS side, close_price,
       if(close_price > highest, highest, lowest) AS old_extreme,
       if(close_price > highest, high_date, low_date) AS old_date, n_earlier
FROM ranges
WHERE n_earlier >= 100 AND close_price NOT BETWEEN lowest AND highest
