SELECT word, count(*) AS occurrences FROM ${kept_words} GROUP BY word
