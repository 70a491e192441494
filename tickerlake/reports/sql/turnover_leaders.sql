-- Each year's ten most traded stocks and their share of all turnover.
WITH standing AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND series IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, series, trade_date ORDER BY row_id DESC) = 1
), stocks AS (
    SELECT year(trade_date)::INT AS trade_year, symbol, count(DISTINCT series) AS n_series,
           sum(turnover) AS total_turnover
    FROM standing WHERE turnover > 0 GROUP BY ALL
)
SELECT trade_year, row_number() OVER down::INT AS place, symbol, n_series, total_turnover,
       total_turnover / sum(total_turnover) OVER whole AS turnover_share,
       sum(total_turnover) OVER down / sum(total_turnover) OVER whole AS cumulative_share
FROM stocks
WINDOW whole AS (PARTITION BY trade_year),
       down AS (PARTITION BY trade_year ORDER BY total_turnover DESC, symbol)
QUALIFY place <= 10
