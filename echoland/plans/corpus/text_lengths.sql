SELECT doc_id, length(text)::INT AS text_length FROM documents
