-- What remains of each document without the 20-word runs that also start earlier. Ids are unique.
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM words
), repeats AS (
    SELECT doc_id, word, place,
           len(run) = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
               AS is_repeat
    FROM runs
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT * FROM repeats
          QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place
                                               ROWS 19 PRECEDING))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
