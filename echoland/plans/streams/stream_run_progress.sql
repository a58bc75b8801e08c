SELECT
    log_path,
    count(*) OVER (PARTITION BY log_path) AS messages,
    line_no AS last_line_no,
    trim(message, ' ') AS last_message,
    CASE
        WHEN last_message = 'Concluded!' THEN 'finished'
        WHEN contains(line_text, '| ERROR') THEN 'failed'
        ELSE 'open'
    END AS state
FROM ${log_messages}
QUALIFY line_no = max(line_no) OVER (PARTITION BY log_path)
