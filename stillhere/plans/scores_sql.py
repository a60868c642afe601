"""DuckDB reference queries for the scoring plans."""

from stillhere.plans.common_sql import (
    BOTH_SOURCES,
    DIMS,
    IN_REQUESTED_BUCKETS,
    LAKE,
    SCORED,
    WAREHOUSE,
    validated_requests,
    clients,
    clients_for_runs,
    days,
    expected_days,
    moment,
    params_as_of,
    prob_alive,
    prob_return,
    scored,
    with_scores,
    total,
    with_first_day_dims,
)

_SCORES = """prob_active, e_total_days_in_next_7_days, e_total_days_in_next_14_days, e_total_days_in_next_21_days,
    e_total_days_in_next_28_days, prob_daily_usage, prob_daily_leave, prob_mau"""
_PROFILE = f"client_id, sample_id, recency, frequency, n AS num_opportunities, max_day, min_day, {DIMS}, {_SCORES}"

SCORE_JOB = f"SELECT {_PROFILE} FROM {scored(with_first_day_dims(clients(), DIMS))}"

SCORE_JOB_WAREHOUSE = f"SELECT {_PROFILE} FROM {scored(with_first_day_dims(clients(WAREHOUSE), DIMS, WAREHOUSE))}"

SCORE_JOB_RERUN = f"""
SELECT run_date AS submission_date_s3, client_id, sample_id, frequency, prob_active
FROM {scored(clients_for_runs("2024-06-29", "2024-06-30"))}
WHERE run_date = DATE '2024-06-29' OR sample_id IN ('1', '42')"""

_BACKFILL_CLIENTS = clients_for_runs(*(f"2024-06-{day}" for day in range(24, 31)))

SCORE_BACKFILL = f"""
SELECT run_date AS submission_date_s3, client_id, sample_id, recency, frequency, n AS num_opportunities,
    prob_active, e_total_days_in_next_28_days, prob_mau
FROM {scored(_BACKFILL_CLIENTS)}"""

_SUNDAY_RUN_CLIENTS = clients_for_runs(*(f"2024-03-{day}" for day in (10, 17, 24, 31)))

PROFILES_PUBLISH_GATE = f"""
WITH RECURSIVE runs AS (
    SELECT run_date, count(*) AS n_clients, list(least(floor(10 * prob_mau), 9)) AS bins
    FROM {scored(_SUNDAY_RUN_CLIENTS)} GROUP BY 1),
shares AS (
    SELECT run_date, n_clients, bin, len(list_filter(bins, lambda own: own = bin)) / n_clients AS share
    FROM runs, range(10) b(bin)),
shifts AS (
    SELECT a.run_date, a.n_clients, b.run_date AS baseline_date, sum(abs(a.share - b.share)) / 2 AS shift
    FROM shares a JOIN shares b USING (bin) GROUP BY ALL),
audits AS (
    SELECT run_date, n_clients, NULL::DATE AS baseline_date, NULL::DOUBLE AS shift, true AS published
    FROM runs WHERE run_date = DATE '2024-03-10'
    UNION ALL
    SELECT s.*, s.shift <= 0.1 FROM audits a
    JOIN shifts s ON s.run_date = a.run_date + 7 AND s.baseline_date = if(a.published, a.run_date, a.baseline_date))
FROM audits"""


def _observed_moment(
    times_p: int, churned: int, survived: str, observed_until: str
) -> str:
    inactive = f"{observed_until} - len(list_filter(unobserved, lambda age: age <= {observed_until})) - frequency"
    return moment(f"frequency + {times_p}", inactive, str(churned), survived)


def _observed_likelihood(times_p: int) -> str:
    churn_term = total("recency", "n", _observed_moment(times_p, 1, "s", "s"))
    return f"({_observed_moment(times_p, 0, 'n', 'n')} + {churn_term})"


OUTAGE_CORRECTED_SCORES = f"""
WITH visits AS (SELECT DISTINCT client_id, sample_id, day FROM {LAKE}),
daily AS (
    SELECT submission_date, count(day) AS active
    FROM {days("2023-12-13", "2024-04-17")} LEFT JOIN visits ON day = submission_date GROUP BY 1),
outages AS (
    SELECT list(a.submission_date) AS lost FROM daily a JOIN daily b ON b.submission_date = a.submission_date - 7
    WHERE a.active = 0 OR a.active < b.active / 2),
seen AS (
    SELECT client_id, sample_id, list(day) AS own, min(day) AS min_day, max(day) - min(day) AS recency,
        count(*) - 1 AS frequency, DATE '2024-04-17' - min(day) AS n
    FROM visits WHERE day BETWEEN DATE '2023-12-20' AND DATE '2024-04-17' GROUP BY 1, 2),
gaps AS (
    SELECT *, [day - min_day FOR day IN lost IF day > min_day AND NOT list_contains(own, day)] AS unobserved
    FROM seen, outages, {params_as_of("2024-04-17")})
SELECT client_id, sample_id, len(unobserved)::INT AS unobserved_days,
    {_observed_moment(0, 0, "n", "n")} / likelihood AS prob_active,
    {_observed_likelihood(1)} / likelihood AS prob_daily_usage,
    {total("n", "n + 28", _observed_moment(1, 0, "s + 1", "s"))} / likelihood AS prob_mau
FROM (SELECT *, {_observed_likelihood(0)} AS likelihood FROM gaps)"""

SCORE_REQUESTS_RUN = f"""
WITH requests AS (
    SELECT *, coalesce(fault, if(newest IS NULL, 'no_params', 'done')) AS status
    FROM (
        SELECT *, (SELECT max(submission_date_s3) FROM model_params WHERE submission_date_s3 <= run_date) AS newest
        FROM {validated_requests("score", "[]::INT[]")})),
summaries AS (
    SELECT request_id, run_date, max(day) - min(day) AS recency, count(DISTINCT day) - 1 AS frequency,
        run_date - min(day) AS n
    FROM requests JOIN {BOTH_SOURCES} USING (source)
    WHERE status = 'done' AND run_date - day BETWEEN 0 AND win::BIGINT - 1 AND {IN_REQUESTED_BUCKETS}
    GROUP BY request_id, run_date, client_id, sample_id),
totals AS (SELECT request_id, count(*) AS clients, sum(prob_active) AS alive FROM {scored("summaries")} GROUP BY 1)
SELECT request_id, status,
    CASE WHEN status = 'done' THEN newest END AS params_date,
    CASE WHEN status = 'done' THEN coalesce(clients, 0) END AS n_clients,
    CASE WHEN status = 'done' THEN coalesce(alive, 0) END AS expected_alive
FROM requests LEFT JOIN totals USING (request_id)"""

_ALL_PATTERNS = f"""(
    SELECT * FROM range(120) r(recency), range(120) f(frequency), range(120) a(n), {params_as_of("2024-06-30")}
    WHERE frequency <= recency AND recency <= n AND (frequency = 0) = (recency = 0))"""

PATTERN_SCORE_TABLE = f"""
SELECT recency::INT AS recency, frequency, n::INT AS n, likelihood, {_SCORES} FROM {with_scores(_ALL_PATTERNS)}"""

SURVIVAL_OUTLOOK = f"""
SELECT client_id, sample_id, horizon_days, {prob_alive("horizon_days")} AS prob_alive,
    {expected_days("horizon_days")} AS expected_days, {prob_return("horizon_days")} AS prob_return
FROM (SELECT *, unnest([1, 7, 90, 365]) AS horizon_days FROM {SCORED})"""

_SURVIVAL_PROBABILITY = (
    f"{moment('0', '0', '0', 'n + s')} / {moment('0', '0', '0', 'n')}"
)

REMAINING_LIFETIME = f"""
WITH ages AS (SELECT * FROM range(120) a(n), {params_as_of("2024-06-30")}),
curves AS (SELECT n, s, {_SURVIVAL_PROBABILITY} AS stays FROM ages, range(3651) d(s)),
worth AS (SELECT n, {total("1", "40000", f"pow(0.999, s) * {_SURVIVAL_PROBABILITY}")} AS discounted_stay FROM ages)
SELECT client_id, sample_id, s::INT AS median_days_left,
    prob_active * (alpha + frequency) / (alpha + beta + c.n) * discounted_stay AS discounted_days
FROM (SELECT *, 0.5 / greatest(prob_active, 0.25) AS halving FROM {SCORED}) c
JOIN worth USING (n)
ASOF LEFT JOIN curves ON c.n = curves.n AND halving >= stays"""

_CUSTOMERS = f"""(
    SELECT *, 0.825::DOUBLE AS alpha, 0.68::DOUBLE AS beta, 0.0876::DOUBLE AS gamma, 1.385::DOUBLE AS delta
    FROM {clients("(SELECT o_custkey, o_orderdate::DATE AS day FROM orders)", "2000-12-31", keys="o_custkey")})"""

ORDERS_REPEAT_SCORES = f"""
SELECT o_custkey, recency, frequency, n AS num_opportunities, prob_active, e_total_days_in_next_14_days, prob_mau
FROM {with_scores(_CUSTOMERS)}"""
