-- Per stock and year, the momentum rule that gained most in the years before, and what it earned.
WITH bars AS (
    SELECT * FROM daily_prices
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
), steps AS (
    SELECT symbol, trade_date, close_price,
           lag(close_price) OVER w AS last_close, lag(trade_date) OVER w AS last_date
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY last_close IS NOT NULL
), returns AS (
    SELECT s.symbol, trade_date,
           greatest(-0.2, least(0.2,
               coalesce(product(share_ratio), 1) * close_price / last_close - 1)) AS ret
    FROM steps s
    LEFT JOIN (SELECT DISTINCT * FROM corporate_actions) a
        ON a.symbol = s.symbol AND ex_date > last_date AND ex_date <= trade_date
        AND action_type IN ('split', 'bonus') AND share_ratio > 0
    GROUP BY s.symbol, trade_date, close_price, last_close
), pasts AS (
    SELECT *, list(ret) OVER (PARTITION BY symbol ORDER BY trade_date
                              ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING) AS past
    FROM returns
), signals AS (
    SELECT symbol, trade_date, ret, lookback,
           if(len(past) >= lookback, round(list_sum(past[-lookback:]), 9), NULL) AS signal
    FROM pasts, unnest([5, 10, 20, 60, 120]) l(lookback)
), days AS (
    SELECT *, coalesce(signal > hurdle, false) AS held,
           held <> lag(held, 1, false) OVER (PARTITION BY symbol, lookback, hurdle
                                             ORDER BY trade_date) AS traded
    FROM signals, unnest([0, 0.02, 0.05, 0.1]::DOUBLE[]) h(hurdle)
), years AS (
    SELECT symbol, year(trade_date)::INT AS trade_year, lookback, hurdle, count(*) AS n_returns,
           sum(if(held, ret, 0) - if(traded, 0.001, 0)) AS gain,
           count(*) FILTER (traded)::INT AS n_trades, round(sum(ret), 9) AS passive_gain
    FROM days
    GROUP BY 1, 2, 3, 4
), played AS (
    SELECT symbol, trade_year, lookback, hurdle, round(sum(gain) OVER past, 9) AS past_gain,
           round(gain, 9) AS rule_gain, n_trades, passive_gain
    FROM years
    WINDOW past AS (PARTITION BY symbol, lookback, hurdle ORDER BY trade_year
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY sum(n_returns) OVER past >= 250
)
SELECT * FROM played
QUALIFY row_number() OVER (PARTITION BY symbol, trade_year
                           ORDER BY past_gain DESC, lookback, hurdle) = 1
