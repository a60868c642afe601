"""DuckDB reference queries for the data quality checks on the activity tables."""

from stillhere.plans.common_sql import (
    BOTH_SOURCES,
    DIMS,
    LAKE,
    LATE_DELIVERIES,
    IS_VALID_BUCKET,
    days,
)

_IN_WINDOW = "day BETWEEN DATE '2024-03-03' AND DATE '2024-06-30'"

PARTITION_HEALTH = f"""
SELECT *,
    CASE WHEN n_rows = 0 THEN 'missing' WHEN 2 * n_clients < clients_week_before THEN 'low' ELSE 'ok' END AS status
FROM (
    SELECT *, lag(n_clients, 7) OVER (ORDER BY submission_date) AS clients_week_before
    FROM (
        SELECT submission_date, count(day) AS n_rows,
            count(DISTINCT (client_id, sample_id)) FILTER (day IS NOT NULL) AS n_clients,
            count(DISTINCT sample_id) FILTER ({IS_VALID_BUCKET}) AS n_buckets
        FROM {days("2024-01-01", "2024-08-04")} LEFT JOIN {LAKE} ON day = submission_date GROUP BY 1))"""

RFN_INVARIANT_AUDIT = f"""
SELECT client_id, sample_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_days, max(copies) AS max_rows_per_day,
    count(*) FILTER (variants > 1) AS conflicting_days, sum(copies) - 1 > max(day) - min(day) AS impossible
FROM (
    SELECT client_id, sample_id, day, count(*) AS copies, count(DISTINCT ({DIMS})) AS variants
    FROM {LAKE} WHERE {_IN_WINDOW} GROUP BY 1, 2, 3)
GROUP BY 1, 2 HAVING n_rows > n_days"""

DIMS_STABILITY = " UNION ALL ".join(
    f"""
SELECT '{name}' AS dimension, count(*) AS n_clients, count(*) FILTER (n_values = 0) AS n_unknown,
    count(*) FILTER (n_values = 1) AS n_stable, count(*) FILTER (n_values > 1) AS n_changing
FROM (SELECT count(DISTINCT {name}) AS n_values FROM {LAKE} WHERE {_IN_WINDOW} GROUP BY client_id, sample_id)"""
    for name in DIMS.split(", ")
)

SOURCE_RECONCILIATION = f"""
SELECT day AS submission_date, count(*) FILTER (len(sources) = 2) AS in_both,
    count(*) FILTER (sources = ['lake']) AS lake_only, count(*) FILTER (sources = ['warehouse']) AS warehouse_only
FROM (
    SELECT day, list(DISTINCT source) AS sources FROM {BOTH_SOURCES} WHERE {_IN_WINDOW}
    GROUP BY day, client_id, sample_id)
GROUP BY 1"""

STALE_RUN_DATES = f"""
WITH gained AS (SELECT client_id, sample_id, day FROM {LATE_DELIVERIES} EXCEPT SELECT client_id, sample_id, day FROM {LAKE})
SELECT submission_date AS run_date,
    count(DISTINCT (client_id, sample_id)) FILTER (day IS NOT NULL) AS n_clients_changed, count(day) AS n_days_gained
FROM {days("2024-06-17", "2024-06-30")} LEFT JOIN gained ON day BETWEEN submission_date - 119 AND submission_date
GROUP BY 1"""

# The exact counts that the frequent-items sketch approximates.
ROWS_PER_CLIENT_ID = "SELECT client_id, count(*) AS n_rows FROM clients_daily WHERE client_id IS NOT NULL GROUP BY 1"
