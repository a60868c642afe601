"""DuckDB SQL for the accuracy reports."""

from stillhere.plans.common_sql import (
    LAKE,
    SCORED,
    actual_days,
    clients,
    clients_for_runs,
    days,
    expected_days,
    moment,
    params_as_of,
    client_join_condition,
    scored,
    with_scores,
    total,
    with_first_day_dims,
    with_holdout_days,
)


def _holdout_14_days(summaries: str) -> str:
    return f"""(
    SELECT *, e_total_days_in_next_14_days AS expected, {actual_days(14)} AS actual
    FROM {scored(with_holdout_days(summaries))})"""


_SCORED_HOLDOUT = scored(with_holdout_days(clients()))
_RETURNS = f"(SELECT *, {actual_days(28)} > 0 AS returned FROM {_SCORED_HOLDOUT})"
_BASE_METRICS = """count(*) AS n_clients, sum(actual)::BIGINT AS actual_days, sum(expected) AS expected_days,
    avg(abs(expected - actual)) AS mae"""
_ERROR_METRICS = f"{_BASE_METRICS}, sqrt(avg((expected - actual) ^ 2)) AS rmse"

HOLDOUT_ERRORS = f"""
SELECT horizon_days, {_ERROR_METRICS}
FROM (
    SELECT horizon_days, {expected_days("horizon_days")} AS expected, {actual_days("horizon_days")} AS actual
    FROM (SELECT *, unnest([7, 14, 21, 28]) AS horizon_days FROM {_SCORED_HOLDOUT}))
GROUP BY 1"""

HOLDOUT_CALIBRATION = f"""
SELECT axis, axis_value, count(*) AS n_clients, avg(actual) AS mean_actual, avg(expected) AS mean_expected
FROM (
    SELECT unnest(['frequency', 'recency', 'n']) AS axis, unnest([frequency::INT, recency, n]) AS axis_value,
        actual, expected
    FROM {_holdout_14_days(clients())})
GROUP BY 1, 2"""

SEGMENT_HOLDOUT_ERRORS = f"""
SELECT country, os, {_BASE_METRICS} FROM {_holdout_14_days(with_first_day_dims(clients(), "country, os"))} GROUP BY 1, 2"""

MAU_RELIABILITY = f"""
SELECT least(floor(10 * prob_mau), 9)::INT AS bin, count(*) AS n_clients, count(*) FILTER (returned) AS n_returned,
    avg(prob_mau) AS mean_prob, avg((prob_mau - returned::INT) ^ 2) AS brier
FROM {_RETURNS} GROUP BY 1"""

# Isotonic regression (max-min formula): among the intervals that contain a bin, take the minimum return rate
# for each start bin, then the maximum of those rates.
MAU_RECALIBRATION = f"""
WITH bins AS (
    SELECT least(floor(100 * prob_mau), 99)::INT AS bin, count(*) AS n_clients,
        count(*) FILTER (returned) AS n_returned
    FROM {_RETURNS} GROUP BY 1),
stretches AS (
    SELECT a.bin AS low, z.bin AS high, sum(b.n_returned) / sum(b.n_clients) AS rate
    FROM bins a JOIN bins b ON a.bin <= b.bin JOIN bins z ON b.bin <= z.bin GROUP BY 1, 2)
SELECT bin, n_clients, n_returned, max(rate) AS calibrated_prob
FROM (SELECT bins.*, low, min(rate) AS rate FROM bins JOIN stretches ON bin BETWEEN low AND high GROUP BY ALL)
GROUP BY ALL"""

SCORE_RANKING_AUC = f"""
WITH ranked AS (
    SELECT score, returned,
        rank() OVER (PARTITION BY score ORDER BY value) + (count(*) OVER (PARTITION BY score, value) - 1) / 2 AS place
    FROM (
        SELECT returned, unnest(['prob_active', 'prob_mau', 'frequency', 'max_day']) AS score,
            unnest([round(prob_active, 9), round(prob_mau, 9), frequency, epoch(max_day)]) AS value
        FROM {_RETURNS}))
SELECT score, count(*) FILTER (returned) AS n_returned, count(*) FILTER (NOT returned) AS n_absent,
    (sum(place) FILTER (returned) - n_returned * (n_returned + 1) / 2) / nullif(n_returned * n_absent, 0) AS auc
FROM ranked GROUP BY 1"""

DAILY_ACTIVE_FORECAST = f"""
SELECT *, sum(expected_active) OVER (ORDER BY submission_date) AS expected_cumulative,
    (sum(actual_active) OVER (ORDER BY submission_date))::BIGINT AS actual_cumulative
FROM (
    SELECT submission_date,
        sum({moment("frequency + 1", "n - frequency", "0", "n + (submission_date - run_date)")} / likelihood)
            AS expected_active,
        count(*) FILTER (list_contains(later, submission_date - run_date)) AS actual_active
    FROM {_SCORED_HOLDOUT}, {days("2024-07-01", "2024-07-28")} GROUP BY 1)"""

WEEKDAY_ADJUSTED_FORECAST = f"""
WITH recent AS (
    SELECT DISTINCT client_id, sample_id, day FROM {LAKE} WHERE day BETWEEN DATE '2024-05-06' AND DATE '2024-06-30')
SELECT submission_date, expected_active, weekday_factor, expected_active * weekday_factor AS adjusted_active,
    actual_active
FROM (
    SELECT *, (SELECT 7 * avg((isodow(day) = isodow(submission_date))::INT) FROM recent) AS weekday_factor
    FROM ({DAILY_ACTIVE_FORECAST}))"""

TOTAL_MAU_FORECAST = f"""
WITH presence AS (
    SELECT bool_or(day BETWEEN DATE '2024-02-04' AND DATE '2024-06-02') AS was_known,
        bool_or(day BETWEEN DATE '2024-06-03' AND DATE '2024-06-30') AS came,
        bool_or(day BETWEEN DATE '2024-03-03' AND DATE '2024-06-30') AS is_known,
        bool_or(day BETWEEN DATE '2024-07-01' AND DATE '2024-07-28') AS comes
    FROM {LAKE} GROUP BY client_id, sample_id),
parts AS (
    SELECT 'known' AS clients, (SELECT sum(prob_mau) FROM {SCORED}) AS expected_mau,
        count(*) FILTER (comes AND is_known) AS actual_mau
    FROM presence
    UNION ALL
    SELECT 'newcomers', count(*) FILTER (came AND NOT was_known), count(*) FILTER (comes AND NOT is_known)
    FROM presence)
FROM parts UNION ALL SELECT 'all', sum(expected_mau), sum(actual_mau)::BIGINT FROM parts"""

RETURN_AFTER_SILENCE = f"""
WITH silences AS (SELECT (run_date - max_day)::INT AS silent_days, returned, prob_mau FROM {_RETURNS})
SELECT *, (SELECT avg(returned::INT) FROM silences s WHERE s.silent_days >= t.silent_days) AS wrongly_written_off
FROM (
    SELECT silent_days, count(*) AS n_clients, count(*) FILTER (returned) AS n_returned, sum(prob_mau) AS n_expected
    FROM silences GROUP BY 1) t"""

_BACKTEST_CLIENTS = clients_for_runs(
    "2024-05-05", "2024-05-19", "2024-06-02", "2024-06-16", "2024-06-30", "2024-07-14"
)

ROLLING_BACKTEST = f"SELECT run_date, params_date, {_ERROR_METRICS} FROM {_holdout_14_days(_BACKTEST_CLIENTS)} GROUP BY 1, 2"

_CLIENTS_BY_WINDOW_LENGTH = " UNION ALL ".join(
    f"SELECT *, {length} AS model_win FROM {clients(length=length)} WHERE max_day >= DATE '2024-06-01'"
    for length in (30, 60, 90, 120)
)

WINDOW_LENGTH_COMPARISON = f"SELECT model_win, {_ERROR_METRICS} FROM {_holdout_14_days(f'({_CLIENTS_BY_WINDOW_LENGTH})')} GROUP BY 1"


def _binomial_coefficient(num_trials: str) -> str:
    return f"exp(lgamma({num_trials} + 1) - lgamma(frequency + 1) - lgamma({num_trials} - frequency + 1))"


_FREQUENCY_SURVIVAL_TERM = (
    f"{_binomial_coefficient('n')} * {moment('frequency', 'n - frequency', '0', 'n')}"
)
_FREQUENCY_CHURN_TERM = total(
    "frequency",
    "n",
    f"{_binomial_coefficient('s')} * {moment('frequency', 's - frequency', '1', 's')}",
)

FREQUENCY_GOODNESS_OF_FIT = f"""
WITH summaries AS {clients()},
expected AS (
    SELECT frequency, sum(n_clients * ({_FREQUENCY_SURVIVAL_TERM} + {_FREQUENCY_CHURN_TERM})) AS expected
    FROM range(120) f(frequency), (SELECT n, count(*) AS n_clients FROM summaries GROUP BY 1), {params_as_of("2024-06-30")}
    WHERE frequency <= n GROUP BY 1)
SELECT f.frequency, (SELECT count(*) FROM summaries c WHERE c.frequency = f.frequency) AS observed_clients,
    coalesce(expected, 0) AS expected_clients
FROM range(120) f(frequency) LEFT JOIN expected USING (frequency)"""


def _probabilities_for_params(params: str) -> str:
    return f"""(
    SELECT client_id, sample_id, unnest(['prob_active', 'prob_mau', 'prob_daily_usage', 'prob_daily_leave']) AS score,
        unnest([prob_active, prob_mau, prob_daily_usage, prob_daily_leave]) AS value
    FROM {with_scores(f"(SELECT * FROM {clients()}, {params})")})"""


PARAMS_CHANGE_IMPACT = f"""
SELECT a.score, avg(a.value) AS mean_old, avg(b.value) AS mean_new,
    avg(abs(b.value - a.value)) AS mean_abs_change, max(abs(b.value - a.value)) AS max_abs_change
FROM {_probabilities_for_params(params_as_of("2024-06-30", skip=1))} a
JOIN {_probabilities_for_params(params_as_of("2024-06-30"))} b ON {client_join_condition("a", "b")} AND a.score = b.score
GROUP BY 1"""

PARAMS_IN_FORCE = f"""
SELECT day AS submission_date, n_clients, submission_date_s3 AS params_date,
    (day - submission_date_s3)::INT AS age_days, alpha, beta, gamma, delta
FROM (SELECT day, count(DISTINCT (client_id, sample_id)) AS n_clients FROM {LAKE} GROUP BY 1)
ASOF LEFT JOIN model_params ON day >= submission_date_s3"""

# The probability of k active days sums three cases: the client has already churned (k = 0 only), churns after
# s of the 28 days, or survives all of them.
_BINOMIAL_TEMPLATE = "exp(lgamma({0} + 1) - lgamma(k + 1) - lgamma({0} - k + 1))"
_HOLDOUT_CHURN_TERM = total(
    "k",
    "28",
    f"{_BINOMIAL_TEMPLATE.format('s')} * {moment('frequency + k', 'n + s - frequency - k', '1', 'n + s')}",
)
_HOLDOUT_SURVIVAL_TERM = f"{_BINOMIAL_TEMPLATE.format(28)} * {moment('frequency + k', 'n + 28 - frequency - k', '0', 'n + 28')}"

ACTIVE_DAYS_RANGES = f"""
WITH chances AS (
    SELECT client_id, sample_id, k, {actual_days(28)} AS n_holdout,
        if(k = 0, 1 - prob_active, 0) + ({_HOLDOUT_CHURN_TERM} + {_HOLDOUT_SURVIVAL_TERM}) / likelihood AS chance
    FROM {with_holdout_days(SCORED)}, range(29) d(k)),
running AS (SELECT *, sum(chance) OVER (PARTITION BY client_id, sample_id ORDER BY k) AS at_most FROM chances)
SELECT client_id, sample_id, min(k) FILTER (at_most >= 0.05)::INT AS days_low,
    min(k) FILTER (at_most >= 0.5)::INT AS days_median, min(k) FILTER (at_most >= 0.95)::INT AS days_high,
    sum(chance) FILTER (at_most >= 0.05 AND at_most - chance < 0.95) AS prob_within, n_holdout,
    CASE WHEN n_holdout < days_low THEN 'below' WHEN n_holdout > days_high THEN 'above' ELSE 'within' END AS outcome
FROM running GROUP BY client_id, sample_id, n_holdout"""
