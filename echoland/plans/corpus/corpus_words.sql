-- DuckDB lowers a dotted capital I to a bare i, where Unicode adds a combining dot.
SELECT
    doc_id,
    source,
    unnest(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[a-z]{2,}')) AS word
FROM documents
