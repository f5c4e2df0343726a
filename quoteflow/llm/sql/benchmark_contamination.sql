WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
),
windows AS (
    SELECT item_id, least(len(words), 13) AS size,
        unnest([array_to_string(words[i + 1:i + 13], ' ') FOR i IN range(greatest(len(words) - 12, 1))]) AS passage
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
),
places AS (
    SELECT doc_id, size, start, string_agg(word, ' ') OVER onward AS passage
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
    JOIN (SELECT DISTINCT size FROM windows) ON start + size <= n_words
    WHERE doc_id IS NOT NULL
    WINDOW onward AS (PARTITION BY doc_id, size ORDER BY start ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
        FROM places JOIN windows USING (passage, size)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
