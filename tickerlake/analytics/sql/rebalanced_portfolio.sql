-- The daily value of a fund that holds the previous quarter's fifty most traded stocks equally.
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
), moves AS (
    SELECT s.symbol, trade_date,
           close_price / last_close * product(
               CASE WHEN action_type IN ('split', 'bonus') AND share_ratio > 0 THEN share_ratio
                    WHEN action_type = 'dividend' AND cash_amount > 0 AND cash_amount < last_close
                    THEN 1 / (1 - cash_amount / last_close)
                    ELSE 1 END) AS growth
    FROM steps s
    LEFT JOIN (SELECT DISTINCT * FROM corporate_actions) a
        ON a.symbol = s.symbol AND ex_date > last_date AND ex_date <= trade_date
    GROUP BY s.symbol, trade_date, close_price, last_close
), holdings AS (
    SELECT (date_trunc('quarter', trade_date) + INTERVAL 3 MONTH)::DATE AS held_from, symbol
    FROM bars
    WHERE turnover > 0
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY held_from ORDER BY sum(turnover) DESC, symbol) <= 50
), sizes AS (
    SELECT held_from, d.trade_date, coalesce(product(growth), 1) AS size
    FROM holdings h
    JOIN (SELECT DISTINCT trade_date FROM bars) d ON date_trunc('quarter', d.trade_date) = held_from
    LEFT JOIN moves m ON m.symbol = h.symbol AND m.trade_date BETWEEN held_from AND d.trade_date
    GROUP BY held_from, d.trade_date, h.symbol
), daily AS (
    SELECT held_from, trade_date, count(*)::INT AS n_holdings, avg(size) AS mean_size,
           max(size) / sum(size) AS top_weight
    FROM sizes
    GROUP BY 1, 2
), endings AS (
    SELECT held_from, arg_max(mean_size, trade_date) AS final_size FROM daily GROUP BY 1
)
SELECT trade_date, n_holdings,
       1000 * mean_size * coalesce(
           (SELECT product(final_size) FROM endings e WHERE e.held_from < d.held_from), 1
       ) AS fund_value,
       top_weight
FROM daily d
