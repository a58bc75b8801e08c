SELECT
    log_path,
    attempt_no::INT AS attempt_no,
    min(line_no) AS first_line_no,
    count(*) AS messages,
    arg_max(trim(message, ' '), line_no) AS last_message,
    bool_or(trim(message, ' ') = 'Concluded!') AS concluded
FROM (
    SELECT
        *,
        count(*) FILTER (contains(message, 'Num Executors'))
            OVER (PARTITION BY log_path ORDER BY line_no) AS attempt_no
    FROM ${log_messages}
)
WHERE attempt_no > 0
GROUP BY ALL
