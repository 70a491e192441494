-- Runs of sessions within a symbol's life on which it has no row.
WITH sessions AS (
    SELECT day, row_number() OVER (ORDER BY day) AS session_no
    FROM (
        SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE
               AS day
        FROM daily_prices
    )
    WHERE isodow(day) <= 5 AND day NOT IN (SELECT holiday_date FROM market_holidays)
), lives AS (
    SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day
    FROM daily_prices WHERE symbol IS NOT NULL GROUP BY symbol
), missing AS (
    SELECT l.symbol, day, session_no - row_number() OVER (PARTITION BY l.symbol ORDER BY day) AS run
    FROM lives l JOIN sessions ON day BETWEEN first_day AND last_day
    ANTI JOIN daily_prices p ON p.symbol = l.symbol AND p.trade_date = day
)
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS n_sessions
FROM missing
GROUP BY symbol, run
