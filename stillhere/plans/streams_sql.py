"""DuckDB reference queries for each stream's expected output after processing all available data."""

from stillhere.plans.common_sql import (
    LAKE,
    PARSED_DAY,
    SUMMARY_COLUMNS,
    WAREHOUSE,
    clients,
    scored,
    with_holdout_days,
)

STREAM_CLIENT_DAYS = (
    f"SELECT DISTINCT client_id, sample_id, day AS submission_date FROM {LAKE}"
)

STREAM_RFN_STATE = f"SELECT client_id, sample_id, {SUMMARY_COLUMNS} FROM {clients()}"

STREAM_SCORES = f"""
SELECT client_id, sample_id, frequency, prob_active, e_total_days_in_next_28_days, prob_mau
FROM {scored(clients(WAREHOUSE))}"""

STREAM_DAILY_ACTIVE = f"""
SELECT day AS submission_date, country, count(*) AS n_rows, count(DISTINCT (client_id, sample_id)) AS n_clients
FROM {LAKE} GROUP BY 1, 2"""

STREAM_ACTIVITY_SPELLS = f"""
WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY client_id, sample_id ORDER BY day) AS gap
    FROM (
        SELECT DISTINCT client_id, sample_id, day FROM {LAKE}
        WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-08-04'))
SELECT client_id, sample_id, min(day) AS spell_start, max(day) AS spell_end, count(*) AS active_days,
    max(day) <= DATE '2024-07-07' AS lapsed
FROM (SELECT *, count(*) FILTER (gap > 28) OVER (PARTITION BY client_id, sample_id ORDER BY day) AS spell FROM gaps)
GROUP BY client_id, sample_id, spell"""

STREAM_UNEXPECTED_RETURNS = f"""
SELECT client_id, sample_id, prob_mau, run_date + list_min(later)::INT AS return_day
FROM {scored(with_holdout_days(clients()))} WHERE prob_mau < 0.1 AND list_min(later) <= 28"""

STREAM_DELIVERY_LATENESS = f"""
SELECT received_day, count(*) AS n_deliveries, count(*) FILTER (day IS NULL) AS n_bad_day,
    count(*) FILTER (received_day - day > 7) AS n_over_week, max(received_day - day)::INT AS max_lag_days,
    count(DISTINCT day) AS days_touched
FROM (SELECT DISTINCT delivery_id, received_at::DATE AS received_day, {PARSED_DAY} AS day FROM late_deliveries)
GROUP BY 1"""
