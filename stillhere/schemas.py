"""Column names and declared schemas of the input tables."""

CLIENT_KEYS = ("client_id", "sample_id")
DAY = "submission_date"
DIMENSIONS = ("locale", "normalized_channel", "os", "normalized_os_version", "country")
PATTERN_COLUMNS = ("recency", "frequency", "n")
SUMMARY_COLUMNS = (*PATTERN_COLUMNS, "max_day", "min_day")

# Profile column that stores the activity days used for scoring, so late-arriving days can be merged in.
HISTORY = "history"

# Clients are bucketed into sample ids 0 to 99.
N_BUCKETS = 100

# The lake's date column (a yyyyMMdd string) and the date partition column of published results.
LAKE_DAY = "submission_date_s3"
RUN_DATE = "submission_date_s3"

_ATTRIBUTES_SCHEMA = ", ".join(
    f"{name} string" for name in ("app_name", "channel", *DIMENSIONS)
)

LAKE_SCHEMA = (
    f"client_id string, sample_id string, {LAKE_DAY} string, {_ATTRIBUTES_SCHEMA}"
)
WAREHOUSE_SCHEMA = (
    f"client_id string, sample_id bigint, {DAY} date, {_ATTRIBUTES_SCHEMA}"
)
DELIVERY_SCHEMA = f"delivery_id bigint, received_at timestamp_ntz, {LAKE_SCHEMA}"
REQUEST_SCHEMA = (
    "request_id bigint, command string, submission_date string, model_win int, "
    "sample_ids array<int>, source_name string, check_min_users bigint"
)
