"""DuckDB SQL for the audience reports."""

from stillhere.plans.common_sql import (
    LAKE,
    SCORED,
    clients,
    days,
    moment,
    params_as_of,
    client_join_condition,
    scored,
    total,
    with_first_day_dims,
)

SEGMENT_FORECAST = f"""
SELECT CASE grouping(country, os) WHEN 0 THEN 'country_os' WHEN 1 THEN 'country' ELSE 'all' END AS grain, country, os,
    count(*) AS n_clients, sum(prob_active) AS expected_alive, sum(prob_mau) AS expected_mau,
    sum(e_total_days_in_next_28_days) AS expected_days
FROM {scored(with_first_day_dims(clients(), "country, os"))} GROUP BY ROLLUP (country, os)"""

MAU_FORECAST_BY_BUCKET = f"""
SELECT *, 100 * expected_mau / nullif(sum(expected_mau) OVER (), 0) AS ratio_to_total
FROM (
    SELECT sample_id, count(prob_mau) AS n_clients, coalesce(sum(prob_mau), 0) AS expected_mau
    FROM (SELECT range::VARCHAR AS sample_id FROM range(100)) LEFT JOIN {SCORED} USING (sample_id) GROUP BY 1)"""

AT_RISK_CLIENTS = f"""
SELECT client_id, sample_id,
    (row_number() OVER (ORDER BY loss DESC, client_id NULLS FIRST, sample_id NULLS FIRST))::INT AS risk_rank,
    expected_before, expected_now
FROM (
    SELECT a.client_id, a.sample_id, a.e_total_days_in_next_28_days AS expected_before,
        b.e_total_days_in_next_28_days AS expected_now, round(expected_before - expected_now, 6) AS loss
    FROM {scored(clients(last="2024-06-23"))} a JOIN {SCORED} b ON {client_join_condition("a", "b")})
WHERE loss > 0 QUALIFY risk_rank <= 1000"""


def _bands(run_date: str) -> str:
    return f"""(
    SELECT client_id, sample_id, least(floor(5 * prob_active), 4)::INT AS band FROM {scored(clients(last=run_date))})"""


SCORE_MIGRATION = f"""
SELECT coalesce(a.band, -1) AS band_before, coalesce(b.band, -1) AS band_after, count(*) AS n_clients
FROM {_bands("2024-06-02")} a FULL JOIN {_bands("2024-06-30")} b ON {client_join_condition("a", "b")} GROUP BY 1, 2"""

COHORT_RETENTION = f"""
WITH lives AS (
    SELECT min(day) AS first_day, list(DISTINCT day) AS seen FROM {LAKE}
    WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-08-04' GROUP BY client_id, sample_id),
curves AS (
    SELECT date_trunc('week', first_day)::DATE AS cohort_week, k::INT AS week_number, count(*) AS n_clients,
        count(*) FILTER (len(list_filter(seen, lambda d: d - first_day BETWEEN 7 * k - 6 AND 7 * k)) > 0) AS n_retained
    FROM lives JOIN range(1, 32) w(k) ON 7 * k <= DATE '2024-08-04' - first_day GROUP BY 1, 2)
SELECT curves.*, n_retained / n_clients AS retention,
    {total("0", "7", moment("1", "s", "0", "7 * week_number - 6 + s"))} AS model_retention
FROM curves, {params_as_of("2024-08-04")}"""

GROWTH_ACCOUNTING = f"""
WITH lives AS (
    SELECT list(DISTINCT date_trunc('week', day)::DATE) AS weeks FROM {LAKE}
    WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-08-04' GROUP BY client_id, sample_id),
moves AS (
    SELECT submission_date AS period_start, list_contains(weeks, period_start) AS active,
        CASE WHEN list_min(weeks) = period_start THEN 'new'
            WHEN list_contains(weeks, period_start - 7) THEN if(active, 'retained', 'lost')
            WHEN active THEN 'resurrected' END AS change
    FROM lives, {days("2024-01-01", "2024-08-04")} WHERE isodow(submission_date) = 1)
SELECT period_start, count(*) FILTER (active) AS n_active, count(*) FILTER (change = 'new') AS n_new,
    count(*) FILTER (change = 'retained') AS n_retained, count(*) FILTER (change = 'resurrected') AS n_resurrected,
    count(*) FILTER (change = 'lost') AS n_lost
FROM moves GROUP BY 1"""

ROLLING_ACTIVE_USERS = f"""
WITH calendar AS {days("2024-01-01", "2024-08-04")},
gaps AS (
    SELECT submission_date, min(submission_date - day) AS gap
    FROM calendar JOIN {LAKE} ON day BETWEEN submission_date - 28 AND submission_date
    GROUP BY submission_date, client_id, sample_id)
SELECT submission_date, count(*) FILTER (gap = 0) AS dau, count(*) FILTER (gap < 7) AS wau,
    count(*) FILTER (gap < 28) AS mau, count(*) FILTER (gap = 28) AS lapsed
FROM calendar LEFT JOIN gaps USING (submission_date) GROUP BY 1"""

# The exact distinct counts that the sketches approximate.
EXACT_ROLLING_MAU = f"""
SELECT submission_date, country, count(DISTINCT (client_id, sample_id)) AS mau
FROM {days("2024-01-01", "2024-08-04")} JOIN {LAKE} ON day BETWEEN submission_date - 27 AND submission_date
GROUP BY 1, 2"""
