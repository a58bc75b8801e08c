SELECT (row_number() OVER (ORDER BY occurrences DESC, word))::INT AS place, word, occurrences
FROM ${word_count}
QUALIFY place <= 10
