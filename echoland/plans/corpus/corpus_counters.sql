SELECT
    (
        SELECT coalesce(sum(len(regexp_extract_all(text, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+'))), 0)
        FROM documents
    )::BIGINT AS line_count,
    (SELECT count(*) FROM ${corpus_words}) AS total_words,
    count(*) AS kept_words,
    count(DISTINCT word) AS distinct_words
FROM ${kept_words}
