SELECT file_path, string_split(file_path, '/')[-1] AS file_name, size_bytes
FROM stored_files
WHERE len(list_filter(
    regexp_extract_all(file_name, '[\pL\pN_]+'),
    lambda word: regexp_full_match(word, '[Tt][Rr][Aa][Ii][Nn]')
)) > 0
