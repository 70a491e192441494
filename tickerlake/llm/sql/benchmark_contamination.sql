-- Each document's words that lie in ten consecutive words of a test item, or in a shorter item.
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS size
    FROM benchmark
    WHERE len(words) > 0
), docs AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_windows AS (
    SELECT item_id, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items
), doc_windows AS (
    SELECT row_no, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM docs, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT row_no, item_id, unnest(range(start, start + size)) AS place
          FROM doc_windows JOIN item_windows USING (run))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
