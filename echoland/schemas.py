"""Column lists, file schemas and class codes shared by all jobs."""

SPLITS = ("train", "val", "test")
HELD_OUT_SPLITS = ("val", "test")

# Seed for all randomness: file and point sampling, folds, random forests and clustering.
DEFAULT_SEED = 420

# Land-cover class codes and their descriptions.
CLASS_DESCRIPTIONS = {
    1: "Unclassified",
    2: "Soil",
    3: "Low vegetation",
    4: "Medium vegetation",
    5: "High vegetation",
    6: "Building",
    9: "Water",
    17: "Bridge deck",
    64: "Perennial surface",
    66: "Virtual points",
    67: "Miscellaneous - buildings",
}
SOIL = 2
VEGETATION = (3, 4, 5)
HIGH_VEGETATION = 5
BUILDING = 6
WATER = 9
MAX_LABEL = 99

POSITION_COLUMNS = ("x", "y", "z")
BANDS = ("red", "green", "blue", "infrared")
ECHO_ATTRIBUTES = ("intensity", *BANDS, "returnnumber", "numberofreturns")

CELL_FEATURES = (
    "height_above_ground",
    "local_density",
    "local_z_std",
    "local_z_range",
    "roughness",
)
RETURN_FEATURES = ("return_ratio", "is_single_return", "is_last_return")
SPECTRAL_FEATURES = ("ndvi", "green_red_ratio", "ndwi")

# Classifier inputs, in feature vector order.
FEATURES = (
    *ECHO_ATTRIBUTES,
    *POSITION_COLUMNS,
    *CELL_FEATURES,
    *RETURN_FEATURES,
    *SPECTRAL_FEATURES,
)

# Fields of a typed tile file.
TYPED_FIELDS = {
    "xyz": "array<double>",
    "intensity": "smallint",
    "returnnumber": "smallint",
    "numberofreturns": "smallint",
    "scandirectionflag": "smallint",
    "classification": "smallint",
    "synthetic": "smallint",
    "keypoint": "smallint",
    "withheld": "smallint",
    "overlap": "smallint",
    "scananglerank": "float",
    "userdata": "smallint",
    "pointsourceid": "smallint",
    "gpstime": "double",
    "scanchannel": "smallint",
    "red": "smallint",
    "green": "smallint",
    "blue": "smallint",
    "infrared": "smallint",
}

# Fields of an all-text tile file, all stored as strings.
TEXT_FIELDS = (
    "x",
    "y",
    "z",
    "intensity",
    "returnnumber",
    "numberofreturns",
    "scandirectionflag",
    "edgeofflightline",
    "classification",
    "synthetic",
    "keypoint",
    "withheld",
    "overlap",
    "scananglerank",
    "userdata",
    "pointsourceid",
    "gpstime",
    "scanchannel",
    "red",
    "green",
    "blue",
    "infrared",
)

# Fields that describe the scanner rather than the ground.
SCANNER_METADATA = (
    "synthetic",
    "keypoint",
    "withheld",
    "overlap",
    "scananglerank",
    "userdata",
    "pointsourceid",
    "edgeofflightline",
)

TYPED_TILE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in TYPED_FIELDS.items())

# Numeric widths vary between tiles (smallint or int, float or double). The wider types fit both.
WIDE_TILE_SCHEMA = TYPED_TILE_SCHEMA.replace("smallint", "int").replace(
    "float", "double"
)

TEXT_TILE_SCHEMA = ", ".join(f"{name} string" for name in TEXT_FIELDS)

_IO_METRICS_TYPE = "struct<record_count: bigint, byte_count: bigint>"

# Schemas of the landed tables. Tile rows get ID and lineage columns at ingestion.
TABLE_SCHEMAS = {
    "lidar_points": (
        f"point_id bigint, split string, file_name string, {TYPED_TILE_SCHEMA}, landed_at timestamp"
    ),
    "text_points": f"row_id bigint, file_path string, {TEXT_TILE_SCHEMA}",
    "stored_files": "file_path string, size_bytes bigint, modified_at timestamp",
    "manifest_lines": "line_id bigint, split string, line_text string",
    "run_log_lines": "file_path string, line_no bigint, line_text string",
    "metric_files": "file_path string, csv_text string",
    "task_records": (
        "app_id string, task_id bigint, stage_no int, executor string, status string, "
        "launched_at timestamp, finished_at timestamp, "
        "run_ms bigint, cpu_ms bigint, gc_ms bigint, spilled_bytes bigint, "
        f"scanned {_IO_METRICS_TYPE}, shuffle_read {_IO_METRICS_TYPE}, shuffle_written {_IO_METRICS_TYPE}"
    ),
    "documents": "doc_id bigint, text string, source string",
    "stop_words": "line_text string",
}
