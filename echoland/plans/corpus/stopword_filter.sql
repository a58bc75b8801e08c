SELECT doc_id, word, count(*) AS occurrences FROM ${kept_words} GROUP BY doc_id, word
