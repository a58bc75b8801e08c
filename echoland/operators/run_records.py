"""Parse the logs and metric files of training runs into tables.

``log_lines`` has file_path, line_no and line_text. ``metric_files`` has file_path and csv_text.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoland.functions.names import strip_suffix
from echoland.functions.numbers import finite_or_null, parse_double, parse_integer
from echoland.operators.skew import with_running_total
from echoland.run_format import (
    COMPLETION_MESSAGE,
    ERROR_LEVEL,
    LOG_SUFFIX,
    LOG_ORIGIN,
    MESSAGE_SEPARATOR,
    METRIC_COLUMNS,
    SETTING_LABELS,
    STEP_LABELS,
    STAGE_METRICS_SUFFIX,
)

SETTING_TYPES = {
    "num_executors": "int",
    "num_cores": "int",
    "executor_memory": "string",
    "driver_memory": "string",
    "percentage": "double",
    "val_accuracy": "double",
    "test_accuracy": "double",
} | dict.fromkeys(STEP_LABELS, "double")

RESULT_TYPES = (
    {"log_path": "string", "row_no": "int", "csv_path": "string"}
    | dict.fromkeys(METRIC_COLUMNS, "bigint")
    | SETTING_TYPES
)


def extract_log_messages(log_lines: DataFrame) -> DataFrame:
    """Return log_path, line_no, line_text and message for lines logged by a run's main program."""
    return _parse_log_lines(log_lines).filter(_has_message())


def parse_settings(log_lines: DataFrame) -> DataFrame:
    """Parse each log into one row of settings, accuracies and step times.

    Each field takes its last valid value, so a rerun appended to a log overrides the earlier run.
    """
    message = F.col("message")
    raw_value = F.when(message.contains(":"), F.substring_index(message, ":", -1))
    parsed_lines = (
        _parse_log_lines(log_lines)
        .withColumns(
            {
                "as_string": raw_value,
                "step": F.regexp_extract(message, r"\A *TIME: ([^:]*):[^:]*\z", 1),
            }
        )
        .withColumns(
            {
                "as_int": parse_integer(F.col("as_string"), "int"),
                "as_double": parse_double(F.col("as_string")),
            }
        )
        .withColumn("as_double", finite_or_null(F.col("as_double")))
    )
    matches_setting = {
        name: message.contains(label) for name, label in SETTING_LABELS.items()
    } | {name: F.col("step") == label for name, label in STEP_LABELS.items()}

    def get_last_value(name: str) -> Column:
        value_column = f"as_{SETTING_TYPES[name]}"
        line_no = F.when(
            matches_setting[name] & F.isnotnull(value_column), F.col("line_no")
        )
        return F.max_by(value_column, line_no).alias(name)

    return parsed_lines.groupBy("log_path").agg(*map(get_last_value, SETTING_TYPES))


def parse_metrics(metric_files: DataFrame) -> DataFrame:
    """Parse each data row of the .csv files into csv_path, row_no and the 30 metrics."""
    path = F.col("file_path")
    csv_files = metric_files.filter(path.endswith(".csv")).select(
        path.alias("csv_path"), "csv_text"
    )
    return _explode_metric_lines(csv_files)


def match_logs_to_metrics(log_lines: DataFrame, metric_files: DataFrame) -> DataFrame:
    """Return one row per run with its log and metric file paths and a status showing which exist."""

    def extract_run_paths(files: DataFrame, suffix: str, is_log: bool) -> DataFrame:
        path = F.col("file_path")
        return files.filter(path.endswith(suffix)).select(
            strip_suffix(path, suffix).alias("run_path"), F.lit(is_log).alias("is_log")
        )

    has_log = F.max("is_log")
    has_csv = ~F.min("is_log")
    status = F.when(~has_csv, "log_only").when(~has_log, "csv_only").otherwise("paired")
    return (
        extract_run_paths(log_lines, LOG_SUFFIX, is_log=True)
        .unionByName(
            extract_run_paths(metric_files, STAGE_METRICS_SUFFIX, is_log=False)
        )
        .groupBy("run_path")
        .agg(
            F.when(has_log, F.concat("run_path", F.lit(LOG_SUFFIX))).alias("log_path"),
            F.when(has_csv, F.concat("run_path", F.lit(STAGE_METRICS_SUFFIX))).alias(
                "csv_path"
            ),
            status.alias("status"),
        )
    )


def build_results(log_lines: DataFrame, metric_files: DataFrame) -> DataFrame:
    """Build the results table by joining each run's metric rows to the settings from its log.

    The join key is the path, so a missing file does not affect other runs. Files are joined
    one-to-one before being exploded into lines, which avoids hot keys.
    """
    path = F.col("file_path")
    csv_files = metric_files.filter(path.endswith(STAGE_METRICS_SUFFIX)).select(
        F.concat(strip_suffix(path, STAGE_METRICS_SUFFIX), F.lit(LOG_SUFFIX)).alias(
            "log_path"
        ),
        path.alias("csv_path"),
        "csv_text",
    )
    joined = csv_files.join(parse_settings(log_lines), "log_path")
    return _explode_metric_lines(joined).select(*RESULT_TYPES)


def parse_attempts(log_lines: DataFrame) -> DataFrame:
    """Return one row per attempt in a log. Each attempt starts by logging its number of executors."""
    message = F.trim("message")
    is_attempt_start = F.col("message").contains(SETTING_LABELS["num_executors"])
    messages = extract_log_messages(log_lines).drop("line_text")
    return (
        with_running_total(
            messages, ["log_path"], ["line_no"], is_attempt_start.cast("int")
        )
        .filter(F.col("running_total") > 0)
        .groupBy("log_path", F.col("running_total").cast("int").alias("attempt_no"))
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.count("*").alias("messages"),
            F.max_by(message, "line_no").alias("last_message"),
            F.bool_or(message == COMPLETION_MESSAGE).alias("concluded"),
        )
    )


def get_latest_run_states(log_lines: DataFrame) -> DataFrame:
    """Return each log's last message and the run state it implies: 'finished', 'failed' or 'open'."""
    message = F.trim("message")
    state = (
        F.when(message == COMPLETION_MESSAGE, "finished")
        .when(F.col("line_text").contains(ERROR_LEVEL), "failed")
        .otherwise("open")
    )
    return (
        extract_log_messages(log_lines)
        .groupBy("log_path")
        .agg(
            F.count("*").alias("messages"),
            F.max("line_no").alias("last_line_no"),
            F.max_by(message, "line_no").alias("last_message"),
            F.max_by(state, "line_no").alias("state"),
        )
    )


def _has_message() -> Column:
    line = F.col("line_text")
    return line.contains(MESSAGE_SEPARATOR) & line.rlike(f"{LOG_ORIGIN}[0-9]")


def _parse_log_lines(log_lines: DataFrame) -> DataFrame:
    message_start = F.instr("line_text", MESSAGE_SEPARATOR) + len(MESSAGE_SEPARATOR)
    return log_lines.filter(F.col("file_path").endswith(LOG_SUFFIX)).select(
        F.col("file_path").alias("log_path"),
        "line_no",
        "line_text",
        F.when(_has_message(), F.substr("line_text", message_start)).alias("message"),
    )


def _explode_metric_lines(csv_files: DataFrame) -> DataFrame:
    """Explode csv_text into one row per data line, looking up each metric by header name."""
    passthrough_columns = [name for name in csv_files.columns if name != "csv_text"]
    header = F.translate(
        F.get("lines", 0), string.ascii_uppercase + "_", string.ascii_lowercase
    )

    def get_field(name: str) -> Column:
        position = F.array_position("names", name.replace("_", "")).cast("int")
        return F.get("cells", position - 1).alias(name)

    return (
        csv_files.withColumn("lines", F.array_remove(F.split("csv_text", r"\r?\n"), ""))
        .withColumn("names", F.split(header, ","))
        .select(
            *passthrough_columns,
            "names",
            F.posexplode_outer("lines").alias("row_no", "line"),
        )
        .filter(F.coalesce("row_no", F.lit(0)) > 0)
        .withColumn("cells", F.split("line", ","))
        .select(*passthrough_columns, "row_no", *map(get_field, METRIC_COLUMNS))
        .withColumns({name: parse_integer(F.col(name)) for name in METRIC_COLUMNS})
    )
