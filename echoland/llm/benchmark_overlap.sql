WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS row_no,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS length FROM texts WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT is_item, id, row_no, length, unnest(range(1, len(words) - length + 2)) AS start,
           unnest([array_to_string(words[i:i + length - 1], ' ')
                   FOR i IN range(1, len(words) - length + 2)]) AS stretch
    FROM texts JOIN lengths ON NOT is_item OR length = least(len(words), 10)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT d.row_no, CAST(i.id AS VARCHAR) AS item,
                 unnest(range(d.start, d.start + d.length)) AS place
          FROM stretches d JOIN stretches i USING (stretch)
          WHERE i.is_item AND NOT d.is_item)
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
