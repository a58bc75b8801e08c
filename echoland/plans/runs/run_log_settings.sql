WITH readings AS (
    SELECT
        *,
        string_split(message, ':') AS parts,
        parts[-1] AS spelled,
        CASE WHEN len(parts) = 3 AND starts_with(ltrim(message, ' '), 'TIME: ')
            THEN parts[2][2:] END AS step,
        CASE WHEN regexp_full_match(spelled, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(spelled AS INT) END AS whole,
        CASE
            WHEN regexp_full_match(spelled, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(spelled AS DOUBLE)) THEN spelled::DOUBLE END AS amount
    FROM ${log_messages}
    WHERE contains(message, ':')
)
SELECT
    log_path,
    arg_max(whole, line_no) FILTER (contains(message, 'Num Executors')) AS num_executors,
    arg_max(whole, line_no) FILTER (contains(message, 'Num Cores')) AS num_cores,
    arg_max(spelled, line_no) FILTER (contains(message, 'Executor memory')) AS executor_memory,
    arg_max(spelled, line_no) FILTER (contains(message, 'Driver memory')) AS driver_memory,
    arg_max(amount, line_no) FILTER (contains(message, 'Percentage')) AS percentage,
    arg_max(amount, line_no) FILTER (contains(message, 'Val Accuracy')) AS val_accuracy,
    arg_max(amount, line_no) FILTER (contains(message, 'Test Accuracy')) AS test_accuracy,
    arg_max(amount, line_no) FILTER (step = 'Feature Engineering') AS time_features,
    arg_max(amount, line_no) FILTER (step = 'Count Rows') AS time_count_rows,
    arg_max(amount, line_no) FILTER (step = 'Pipeline Fit') AS time_fit,
    arg_max(amount, line_no) FILTER (step = 'Validation') AS time_validation,
    arg_max(amount, line_no) FILTER (step = 'Test') AS time_test,
    arg_max(amount, line_no) FILTER (step = 'Final Time') AS time_final,
    arg_max(amount, line_no) FILTER (step = 'Final Time supressed count rows') AS time_final_net
FROM (SELECT DISTINCT file_path AS log_path FROM run_log_lines WHERE ends_with(file_path, '.log'))
LEFT JOIN readings USING (log_path)
GROUP BY log_path
