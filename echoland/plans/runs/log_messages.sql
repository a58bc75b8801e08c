SELECT
    file_path AS log_path,
    line_no,
    line_text,
    substr(line_text, strpos(line_text, ' - ') + 3) AS message
FROM run_log_lines
WHERE ends_with(file_path, '.log')
    AND regexp_matches(line_text, '__main__:<module>:[0-9]')
    AND contains(line_text, ' - ')
