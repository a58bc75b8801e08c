"""Reporting helpers for jobs. Reports are computed regardless of the log level."""

import logging

from pyspark.sql import DataFrame

from echoland.storage.exports import export_csv, read_csv_export

_PREVIEW_ROWS = 20


def format_rows(df: DataFrame, limit: int | None = None) -> str:
    """Format rows as an aligned table of untruncated values, adding '...' if over ``limit``."""
    rows = df.collect() if limit is None else df.take(limit + 1)
    lines = [df.columns, *([str(value) for value in row] for row in rows[:limit])]
    widths = [max(map(len, column)) for column in zip(*lines)]
    table = ["  ".join(map(str.ljust, line, widths)).rstrip() for line in lines]
    return "\n".join(table + ["..."] * (len(rows) == len(lines)))


def log_rows(logger: logging.Logger, title: str, df: DataFrame) -> None:
    """Log all rows of a DataFrame with a fixed row count, such as one row per column."""
    logger.info("%s\n%s", title, format_rows(df))


def save_report(
    logger: logging.Logger,
    title: str,
    df: DataFrame,
    output_dir: str,
    level: int = logging.INFO,
) -> None:
    """Export a DataFrame of any size as CSV and log its row count, path and a preview."""
    path = export_csv(df, output_dir)
    saved_df = read_csv_export(df.sparkSession, output_dir, dict(df.dtypes))
    count = saved_df.count()
    preview = format_rows(saved_df, _PREVIEW_ROWS)
    logger.log(
        level if count else logging.INFO,
        "%d %s, all in %s\n%s",
        count,
        title,
        path,
        preview,
    )
