"""DuckDB reference queries for the expected contents of the loaded and incrementally updated tables."""

from stillhere.plans.common_sql import (
    DIMS,
    LAKE,
    LATE_DELIVERIES,
    IS_VALID_BUCKET,
    PARSED_DAY,
    SCORED,
    SUMMARY_COLUMNS,
    WAREHOUSE,
    clients,
    clients_for_runs,
    client_join_condition,
    scored,
)

_LAKE_WITH_LATE_ROWS = (
    f"(SELECT * FROM {LAKE} UNION ALL BY NAME SELECT * FROM {LATE_DELIVERIES})"
)

STAGE_WAREHOUSE_EXTRACT = f"""
SELECT client_id, submission_date, sample_id, {DIMS} FROM {WAREHOUSE}
WHERE day >= DATE '2024-04-02' AND day < DATE '2024-07-15'"""

LOAD_DAILY_PARTITIONS = f"""
SELECT {PARSED_DAY} AS submission_date,
    CASE WHEN {PARSED_DAY} IS NULL THEN 'bad_day'
        WHEN coalesce(client_id, '') = '' THEN 'bad_client_id'
        WHEN NOT {IS_VALID_BUCKET} THEN 'bad_sample_id'
        ELSE 'accepted' END AS status,
    count(*) AS n_rows,
    count(DISTINCT (client_id, sample_id, submission_date_s3, app_name, channel, {DIMS})) AS n_distinct_rows
FROM clients_daily GROUP BY 1, 2"""

LATE_ROWS_MERGE = f"""
SELECT client_id, sample_id, day AS submission_date, {DIMS}, delivery_id FROM {_LAKE_WITH_LATE_ROWS}
QUALIFY 1 = row_number() OVER (
    PARTITION BY client_id, sample_id, day
    ORDER BY received_at DESC NULLS LAST, delivery_id DESC, locale NULLS FIRST, normalized_channel NULLS FIRST,
        os NULLS FIRST, normalized_os_version NULLS FIRST, country NULLS FIRST)"""

LATE_ROWS_RESCORE = f"""
SELECT b.client_id, b.sample_id, a.frequency AS frequency_before, b.frequency AS frequency_after,
    a.prob_mau AS prob_mau_before, b.prob_mau AS prob_mau_after
FROM {scored(clients(_LAKE_WITH_LATE_ROWS))} b LEFT JOIN {SCORED} a ON {client_join_condition("a", "b")}
WHERE a.frequency IS DISTINCT FROM b.frequency"""

RFN_DAILY_ROLL = f"SELECT client_id, sample_id, {SUMMARY_COLUMNS} FROM {clients()}"

CURRENT_PROFILES_UPSERT = f"""
SELECT client_id, sample_id, min(run_date) AS first_scored, max(run_date) AS last_scored,
    arg_max(prob_active, run_date) AS prob_active, arg_max(prob_mau, run_date) AS prob_mau
FROM {scored(clients_for_runs("2024-05-05", "2024-06-02", "2024-06-30"))} GROUP BY 1, 2"""

DIMENSION_HISTORY = f"""
WITH states AS (
    SELECT client_id, sample_id, day, {DIMS}, [{DIMS}] AS state FROM {LAKE}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY client_id, sample_id, day ORDER BY {DIMS.replace(",", " NULLS FIRST,")} NULLS FIRST)),
steps AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY client_id, sample_id ORDER BY day) AS changed
    FROM states),
numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY client_id, sample_id ORDER BY day)::INT AS version FROM steps)
SELECT client_id, sample_id, version, {DIMS}, min(day) AS valid_from, max(day) AS last_seen,
    lead(min(day)) OVER (PARTITION BY client_id, sample_id ORDER BY version) AS valid_to, count(*) AS active_days
FROM numbered GROUP BY client_id, sample_id, version, {DIMS}"""
