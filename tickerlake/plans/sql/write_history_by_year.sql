-- Every price row, with or without a company, numbered within its symbol's year.
SELECT year(trade_date)::INT AS trade_year,
       row_number() OVER (
           PARTITION BY p.symbol, year(trade_date) ORDER BY trade_date, row_id, meta_id
       )::INT AS row_in_year,
       company_name, industry, isin_code, p.* EXCLUDE (row_id)
FROM daily_prices p LEFT JOIN stock_metadata m ON p.symbol = m.symbol
