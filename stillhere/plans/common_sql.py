"""Shared DuckDB SQL fragments for the reference queries that define the plans' expected results.

The SQL is deliberately straightforward, using distinct counts, range joins and the model's Beta-function formulas.
It shares no logic with the Spark code, so each implementation is an independent check on the other.
"""

from __future__ import annotations

DIMS = "locale, normalized_channel, os, normalized_os_version, country"
SUMMARY_COLUMNS = "recency, frequency, n, max_day, min_day"
POPULATION_FILTER = "app_name = 'Desktop' AND channel = 'release'"
PARSED_DAY = """CASE WHEN regexp_full_match(submission_date_s3, '[0-9]{8}') AND submission_date_s3 >= '0001'
    THEN try_strptime(submission_date_s3, '%Y%m%d')::DATE END"""
IS_VALID_BUCKET = "coalesce(regexp_full_match(sample_id, '[1-9]?[0-9]'), false)"

LAKE = f"(SELECT *, {PARSED_DAY} AS day FROM clients_daily WHERE {POPULATION_FILTER} AND day IS NOT NULL)"
LATE_DELIVERIES = f"(SELECT *, {PARSED_DAY} AS day FROM late_deliveries WHERE {POPULATION_FILTER} AND day IS NOT NULL)"
WAREHOUSE = (
    f"(SELECT *, submission_date AS day FROM warehouse_daily WHERE {POPULATION_FILTER})"
)
BOTH_SOURCES = f"""(
    SELECT 'lake' AS source, client_id, sample_id, day FROM {LAKE}
    UNION ALL SELECT 'warehouse', client_id, sample_id::VARCHAR, day FROM {WAREHOUSE})"""


def days(first: str, last: str) -> str:
    return f"(SELECT unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY))::DATE AS submission_date)"


def clients(
    activity: str = LAKE,
    last: str = "2024-06-30",
    length: int = 120,
    keys: str = "client_id, sample_id",
) -> str:
    """Return SQL for client summaries over the ``length`` days ending on ``last``, which becomes ``run_date``."""
    return f"""(
    SELECT {keys}, DATE '{last}' AS run_date, (max(day) - min(day))::INT AS recency,
        count(DISTINCT day) - 1 AS frequency, (DATE '{last}' - min(day))::INT AS n,
        max(day) AS max_day, min(day) AS min_day, count(*) AS n_rows
    FROM {activity} WHERE day BETWEEN DATE '{last}' - {length - 1} AND DATE '{last}' GROUP BY {keys})"""


def clients_for_runs(*run_dates: str) -> str:
    return f"({' UNION ALL '.join(clients(last=run_date) for run_date in run_dates)})"


def client_join_condition(left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}"
        for key in ("client_id", "sample_id")
    )


def with_first_day_dims(summaries: str, dims: str, activity: str = LAKE) -> str:
    """Add ``dims`` from each client's first active day, breaking ties in ascending order with nulls first."""
    order_by = ", ".join(f"{name} NULLS FIRST" for name in dims.split(", "))
    return f"""(
    SELECT c.*, {dims} FROM {summaries} c JOIN {activity} a ON {client_join_condition("c", "a")} AND a.day = c.min_day
    QUALIFY row_number() OVER (PARTITION BY c.client_id, c.sample_id ORDER BY {order_by}) = 1)"""


def with_holdout_days(
    summaries: str, activity: str = LAKE, join_key: str = "client_id"
) -> str:
    """Add ``later``, the active days after the run date for each ``join_key`` value, as a list of day offsets."""
    return f"""(
    SELECT c.*, list_filter(list_transform(coalesce(seen, []), lambda d: d - run_date), lambda k: k > 0) AS later
    FROM {summaries} c LEFT JOIN (SELECT {join_key}, list(DISTINCT day) AS seen FROM {activity} GROUP BY 1) USING ({join_key}))"""


def actual_days(horizon: int | str) -> str:
    return f"len(list_filter(later, lambda k: k <= {horizon}))"


def params_as_of(as_of_date: str, skip: int = 0) -> str:
    return f"""(
    SELECT alpha, beta, gamma, delta FROM model_params WHERE submission_date_s3 <= DATE '{as_of_date}'
    ORDER BY submission_date_s3 DESC LIMIT 1 OFFSET {skip})"""


def moment(active: str, inactive: str, churned: str, survived: str) -> str:
    """Return SQL for E[p^active (1-p)^inactive th^churned (1-th)^survived] under the two Beta distributions."""

    def log_beta_ratio(a: str, b: str, i: str, j: str) -> str:
        return (
            f"lgamma({a} + ({i})) + lgamma({b} + ({j})) - lgamma({a} + {b} + ({i}) + ({j}))"
            f" - lgamma({a}) - lgamma({b}) + lgamma({a} + {b})"
        )

    return f"exp({log_beta_ratio('alpha', 'beta', active, inactive)} + {log_beta_ratio('gamma', 'delta', churned, survived)})"


def total(start: str, stop: str, term: str) -> str:
    """Return SQL that sums ``term`` over ``s`` from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return f"coalesce(list_sum(list_transform(range({start}, {stop}), lambda s: {term})), 0)"


def likelihood(times_p: int = 0, times_th: int = 0) -> str:
    active = f"frequency + {times_p}"
    churn_term = total(
        "recency", "n", moment(active, "s - frequency", f"1 + {times_th}", "s")
    )
    return f"({moment(active, 'n - frequency', str(times_th), 'n')} + {churn_term})"


def prob_alive(horizon: int | str) -> str:
    return (
        f"({moment('frequency', 'n - frequency', '0', f'n + {horizon}')} / likelihood)"
    )


def expected_days(horizon: int | str) -> str:
    return f"({total('n + 1', f'n + {horizon} + 1', moment('frequency + 1', 'n - frequency', '0', 's'))} / likelihood)"


def prob_return(horizon: int | str) -> str:
    return f"({total('n', f'n + {horizon}', moment('frequency + 1', 's - frequency', '0', 's + 1'))} / likelihood)"


def with_scores(relation: str) -> str:
    """Add score columns to a relation that contains an RFN pattern and the four model parameters."""
    horizon_columns = ", ".join(
        f"{expected_days(h)} AS e_total_days_in_next_{h}_days" for h in (7, 14, 21, 28)
    )
    return f"""(
    SELECT *, {prob_alive(0)} AS prob_active, {horizon_columns}, {likelihood(times_p=1)} / likelihood AS prob_daily_usage,
        {likelihood(times_th=1)} / likelihood AS prob_daily_leave, {prob_return(28)} AS prob_mau
    FROM (SELECT *, {likelihood()} AS likelihood FROM {relation}))"""


def scored(summaries: str) -> str:
    """Add score columns using the latest model parameters as of each row's ``run_date``."""
    return with_scores(
        f"""(SELECT c.*, p.submission_date_s3 AS params_date, alpha, beta, gamma, delta
        FROM {summaries} c ASOF JOIN model_params p ON c.run_date >= p.submission_date_s3)"""
    )


def validated_requests(command: str, default_sample_ids: str) -> str:
    return f"""(
    SELECT request_id, coalesce(model_win, 120) AS win, coalesce(sample_ids, {default_sample_ids}) AS buckets,
        coalesce(source_name, 'lake') AS source, coalesce(check_min_users, 50000) AS min_users,
        CASE WHEN regexp_full_match(submission_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND submission_date >= '0001'
            THEN try_cast(submission_date AS DATE) END AS run_date,
        CASE WHEN run_date IS NULL THEN 'bad_date'
            WHEN win < 1 THEN 'bad_window'
            WHEN len(list_filter(buckets, lambda b: b IS NULL OR b NOT BETWEEN 0 AND 99)) > 0 THEN 'bad_sample_ids'
            WHEN source NOT IN ('lake', 'warehouse') THEN 'bad_source' END AS fault
    FROM run_requests WHERE command = '{command}')"""


IN_REQUESTED_BUCKETS = (
    "(len(buckets) = 0 OR list_contains(buckets::VARCHAR[], sample_id))"
)
SCORED = scored(clients())
