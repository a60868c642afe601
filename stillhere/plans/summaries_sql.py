"""DuckDB reference queries for the client summaries."""

from stillhere.plans.common_sql import (
    BOTH_SOURCES,
    DIMS,
    LAKE,
    POPULATION_FILTER,
    PARSED_DAY,
    SUMMARY_COLUMNS,
    actual_days,
    clients,
    with_first_day_dims,
    with_holdout_days,
)

_CLIENTS_90_DAYS = clients(length=90)
_SAMPLED_ACTIVITY = f"(SELECT * FROM {LAKE} WHERE sample_id IN ('1', '42'))"
_GB_ACTIVITY = f"(SELECT * FROM {LAKE} WHERE country = 'GB')"
_CUTOVER_ACTIVITY = f"(SELECT * FROM {BOTH_SOURCES} WHERE (source = 'lake') = (day < DATE '2024-05-01'))"
_EVENTS = "(SELECT user_id, ts::DATE AS day FROM events)"

ACTIVITY_EXTRACT = f"""
SELECT client_id, sample_id, day AS submission_date, {DIMS} FROM {LAKE}
WHERE day BETWEEN DATE '2024-04-02' AND DATE '2024-07-14'"""

RFN_SUMMARY = f"SELECT client_id, sample_id, {SUMMARY_COLUMNS} FROM {_CLIENTS_90_DAYS}"

RFN_HOLDOUT = f"SELECT client_id, sample_id, {SUMMARY_COLUMNS}, {actual_days(14)} AS n_holdout FROM {with_holdout_days(_CLIENTS_90_DAYS)}"

RFN_HOLDOUT_ROW_COUNTS = f"""
SELECT client_id, sample_id, recency, n_rows - 1 AS frequency, n, max_day, min_day, (
    SELECT count(*) FROM {LAKE} a
    WHERE a.client_id = c.client_id AND day BETWEEN DATE '2024-07-01' AND DATE '2024-07-13') AS n_holdout
FROM {_CLIENTS_90_DAYS} c"""

RFN_FIRST_DIMS = f"SELECT client_id, sample_id, {SUMMARY_COLUMNS}, {DIMS} FROM {with_first_day_dims(_CLIENTS_90_DAYS, DIMS)}"

RFN_SAMPLE_BUCKETS = f"SELECT client_id, sample_id, {SUMMARY_COLUMNS} FROM {clients(_SAMPLED_ACTIVITY, length=90)}"

RFN_COUNTRIES = f"SELECT client_id, sample_id, {SUMMARY_COLUMNS} FROM {clients(_GB_ACTIVITY, length=90)}"

_POPULATIONS = {
    "desktop_slice": f"{POPULATION_FILTER} AND os IN ('Quince', 'Floe') AND (locale IN ('en-US', 'de') OR locale IS NULL)",
    "other_apps": "app_name IN ('Mobile', 'Mailer')",
    "everything": "true",
}

RFN_CUSTOM_POPULATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS population, client_id, sample_id, {SUMMARY_COLUMNS}, {actual_days(14)} AS n_holdout
    FROM {with_holdout_days(clients(activity, length=90), activity)}"""
    for name, condition in _POPULATIONS.items()
    for activity in [
        f"(SELECT *, {PARSED_DAY} AS day FROM clients_daily WHERE {condition} AND day IS NOT NULL)"
    ]
)

RFN_SOURCE_CUTOVER = (
    f"SELECT client_id, sample_id, {SUMMARY_COLUMNS} FROM {clients(_CUTOVER_ACTIVITY)}"
)

EVENTS_RFN_HOLDOUT = f"""
SELECT user_id, {SUMMARY_COLUMNS}, {actual_days(7)} AS n_holdout
FROM {with_holdout_days(clients(_EVENTS, "2024-01-23", 23, "user_id"), _EVENTS, "user_id")}"""

PATTERN_COUNTS = (
    f"SELECT recency, frequency, n, count(*) AS n_custs FROM {clients()} GROUP BY ALL"
)
