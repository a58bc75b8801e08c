FROM ${corpus_words} ANTI JOIN stop_words ON word = line_text
