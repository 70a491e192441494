-- Where each former symbol's chain of renamings ends, walked one link at a time.
WITH RECURSIVE links AS (
    SELECT old_symbol, new_symbol FROM symbol_changes
    WHERE old_symbol <> new_symbol
    QUALIFY row_number() OVER (PARTITION BY old_symbol ORDER BY change_id DESC) = 1
), walks AS (
    SELECT old_symbol, new_symbol, 1 AS n_hops FROM links
    UNION ALL
    SELECT w.old_symbol, l.new_symbol, w.n_hops + 1
    FROM walks w JOIN links l ON w.new_symbol = l.old_symbol
    WHERE w.n_hops <= (SELECT count(*) FROM links)
), ends AS (
    SELECT * FROM walks WHERE new_symbol NOT IN (SELECT old_symbol FROM links)
)
SELECT l.old_symbol, e.new_symbol AS current_symbol, e.n_hops,
       CASE WHEN e.n_hops IS NULL THEN 'cycle' ELSE 'resolved' END AS status
FROM links l LEFT JOIN ends e ON l.old_symbol = e.old_symbol
