SELECT word, count(*) AS occurrences, count(DISTINCT doc_id) AS document_count
FROM ${kept_words}
GROUP BY word
