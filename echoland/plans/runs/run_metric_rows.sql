WITH files AS (
    SELECT
        file_path AS csv_path,
        list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda line: line <> '') AS lines,
        string_split(replace(lower(lines[1]), '_', ''), ',') AS names
    FROM metric_files
    WHERE ends_with(file_path, '.csv')
),
data_lines AS (
    SELECT
        *,
        list_transform(
            string_split(lines[row_no + 1], ','),
            lambda cell: TRY_CAST(regexp_extract(cell, '\A *([+-]?[0-9]+) *\z', 1) AS BIGINT)
        ) AS cells
    FROM (SELECT *, unnest(range(1, len(lines))) AS row_no FROM files)
)
SELECT
    csv_path,
    row_no::INT AS row_no,
    cells[list_indexof(names, 'numstages')] AS num_stages,
    cells[list_indexof(names, 'numtasks')] AS num_tasks,
    cells[list_indexof(names, 'elapsedtime')] AS elapsed_time,
    cells[list_indexof(names, 'stageduration')] AS stage_duration,
    cells[list_indexof(names, 'executorruntime')] AS executor_run_time,
    cells[list_indexof(names, 'executorcputime')] AS executor_cpu_time,
    cells[list_indexof(names, 'executordeserializetime')] AS executor_deserialize_time,
    cells[list_indexof(names, 'executordeserializecputime')] AS executor_deserialize_cpu_time,
    cells[list_indexof(names, 'resultserializationtime')] AS result_serialization_time,
    cells[list_indexof(names, 'jvmgctime')] AS jvm_gc_time,
    cells[list_indexof(names, 'shufflefetchwaittime')] AS shuffle_fetch_wait_time,
    cells[list_indexof(names, 'shufflewritetime')] AS shuffle_write_time,
    cells[list_indexof(names, 'resultsize')] AS result_size,
    cells[list_indexof(names, 'diskbytesspilled')] AS disk_bytes_spilled,
    cells[list_indexof(names, 'memorybytesspilled')] AS memory_bytes_spilled,
    cells[list_indexof(names, 'peakexecutionmemory')] AS peak_execution_memory,
    cells[list_indexof(names, 'recordsread')] AS records_read,
    cells[list_indexof(names, 'bytesread')] AS bytes_read,
    cells[list_indexof(names, 'recordswritten')] AS records_written,
    cells[list_indexof(names, 'byteswritten')] AS bytes_written,
    cells[list_indexof(names, 'shufflerecordsread')] AS shuffle_records_read,
    cells[list_indexof(names, 'shuffletotalblocksfetched')] AS shuffle_total_blocks_fetched,
    cells[list_indexof(names, 'shufflelocalblocksfetched')] AS shuffle_local_blocks_fetched,
    cells[list_indexof(names, 'shuffleremoteblocksfetched')] AS shuffle_remote_blocks_fetched,
    cells[list_indexof(names, 'shuffletotalbytesread')] AS shuffle_total_bytes_read,
    cells[list_indexof(names, 'shufflelocalbytesread')] AS shuffle_local_bytes_read,
    cells[list_indexof(names, 'shuffleremotebytesread')] AS shuffle_remote_bytes_read,
    cells[list_indexof(names, 'shuffleremotebytesreadtodisk')] AS shuffle_remote_bytes_read_to_disk,
    cells[list_indexof(names, 'shufflebyteswritten')] AS shuffle_bytes_written,
    cells[list_indexof(names, 'shufflerecordswritten')] AS shuffle_records_written
FROM data_lines
