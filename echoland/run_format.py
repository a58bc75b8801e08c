"""Format constants for training run logs and metrics, shared by their writer and readers."""

import re

LOG_SUFFIX = ".log"
STAGE_METRICS_SUFFIX = "-stagemetrics.csv"
REPORT_SUFFIX = ".txt"

# A log line is '<time> | <level> | <origin><line number> - <message>'.
LOG_ORIGIN = "__main__:<module>:"
MESSAGE_SEPARATOR = " - "
ERROR_LEVEL = "| ERROR"
COMPLETION_MESSAGE = "Concluded!"

# Labels in '<label>: <value>' messages, keyed by output column.
SETTING_LABELS = {
    "num_executors": "Num Executors",
    "num_cores": "Num Cores",
    "executor_memory": "Executor memory",
    "driver_memory": "Driver memory",
    "percentage": "Percentage",
    "val_accuracy": "Val Accuracy",
    "test_accuracy": "Test Accuracy",
}

# Step names in 'TIME: <step>: <seconds>' messages, spelled as in existing logs.
STEP_LABELS = {
    "time_features": "Feature Engineering",
    "time_count_rows": "Count Rows",
    "time_fit": "Pipeline Fit",
    "time_validation": "Validation",
    "time_test": "Test",
    "time_final": "Final Time",
    "time_final_net": "Final Time supressed count rows",
}

# Header of a stage totals CSV file. Times are in milliseconds.
METRIC_HEADERS = (
    "numStages",
    "numTasks",
    "elapsedTime",
    "stageDuration",
    "executorRunTime",
    "executorCpuTime",
    "executorDeserializeTime",
    "executorDeserializeCpuTime",
    "resultSerializationTime",
    "jvmGCTime",
    "shuffleFetchWaitTime",
    "shuffleWriteTime",
    "resultSize",
    "diskBytesSpilled",
    "memoryBytesSpilled",
    "peakExecutionMemory",
    "recordsRead",
    "bytesRead",
    "recordsWritten",
    "bytesWritten",
    "shuffleRecordsRead",
    "shuffleTotalBlocksFetched",
    "shuffleLocalBlocksFetched",
    "shuffleRemoteBlocksFetched",
    "shuffleTotalBytesRead",
    "shuffleLocalBytesRead",
    "shuffleRemoteBytesRead",
    "shuffleRemoteBytesReadToDisk",
    "shuffleBytesWritten",
    "shuffleRecordsWritten",
)

_WORD_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")
METRIC_COLUMNS = tuple(
    _WORD_BOUNDARY.sub("_", header).lower() for header in METRIC_HEADERS
)
