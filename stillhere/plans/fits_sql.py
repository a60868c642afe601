"""DuckDB reference queries for the model-fitting results that need no numerical optimisation."""

from stillhere.plans.common_sql import (
    BOTH_SOURCES,
    IN_REQUESTED_BUCKETS,
    validated_requests,
    likelihood,
)
from stillhere.plans.summaries_sql import PATTERN_COUNTS

FIT_REQUESTS_PREFLIGHT = f"""
WITH requests AS {validated_requests("fit", "[42]")},
counted AS (
    SELECT request_id, count(DISTINCT (client_id, sample_id)) AS n_clients
    FROM requests JOIN {BOTH_SOURCES} USING (source)
    WHERE fault IS NULL AND run_date - day BETWEEN 1 AND win AND {IN_REQUESTED_BUCKETS}
    GROUP BY 1)
SELECT request_id,
    coalesce(fault, if(coalesce(n_clients, 0) > min_users, 'ready', 'too_few_users')) AS status,
    CASE WHEN fault IS NULL THEN run_date - win END AS model_start,
    CASE WHEN fault IS NULL THEN run_date + 6 END AS holdout_last,
    CASE WHEN fault IS NULL THEN coalesce(n_clients, 0) END AS n_users
FROM requests LEFT JOIN counted USING (request_id)"""

PARAMS_LIKELIHOOD = f"""
SELECT *, (row_number() OVER (ORDER BY objective, params_date))::INT AS fit_rank
FROM (
    SELECT submission_date_s3 AS params_date, sum(n_custs)::BIGINT AS n_users,
        sum(n_custs * ln({likelihood()})) AS log_likelihood,
        0.01 * any_value(alpha ^ 2 + beta ^ 2 + gamma ^ 2 + delta ^ 2) - log_likelihood / n_users AS objective
    FROM ({PATTERN_COUNTS}), model_params
    GROUP BY 1)"""
