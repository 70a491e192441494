-- Each price row with each metadata row of its symbol.
SELECT p.symbol, p.* EXCLUDE (symbol), m.* EXCLUDE (symbol, series)
FROM daily_prices p JOIN stock_metadata m ON p.symbol = m.symbol
