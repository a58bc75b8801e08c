SELECT
    log_path, row_no, csv_path, metrics.* EXCLUDE (csv_path, row_no), settings.* EXCLUDE (log_path)
FROM ${run_pairs} AS pairs
JOIN ${run_metric_rows} AS metrics USING (csv_path)
JOIN ${run_log_settings} AS settings USING (log_path)
