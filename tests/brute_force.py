"""Reference implementations of the model, using direct enumeration and simulation, to test the library against."""

import math
import random
from fractions import Fraction


def simulate_days(
    rng: random.Random, params, n: int, use_odds: float = 1.0, leave_odds: float = 1.0
) -> list[int]:
    """Simulate one client for ``n`` days after its first activity and return its active days as offsets."""
    alpha, beta, gamma, delta = params
    usage_prob = rng.betavariate(alpha * use_odds**0.5, beta / use_odds**0.5)
    churn_prob = rng.betavariate(gamma * leave_odds**0.5, delta / leave_odds**0.5)
    active_days = [0]
    for day in range(1, n + 1):
        if rng.random() < churn_prob:
            break
        if rng.random() < usage_prob:
            active_days.append(day)
    return active_days


def simulate_pattern(
    rng: random.Random, params, n: int, **odds: float
) -> tuple[int, int, int]:
    active_days = simulate_days(rng, params, n, **odds)
    return active_days[-1], len(active_days) - 1, n


class ExactPosterior:
    """The posterior for an activity pattern, summed over all possible churn days in exact rational arithmetic."""

    def __init__(self, params, recency: int, frequency: int, n: int):
        self.params = [Fraction(value) for value in params]
        self.recency = recency
        self.frequency = frequency
        self.n = n
        self.likelihood = self._evidence()

    def prob_alive(self, days_ahead: int = 0) -> float:
        return float(
            self._moment(
                self.frequency, self.n - self.frequency, 0, self.n + days_ahead
            )
            / self.likelihood
        )

    def expected_days(self, horizon: int) -> float:
        x, n = self.frequency, self.n
        return float(
            sum(self._moment(x + 1, n - x, 0, n + day) for day in range(1, horizon + 1))
            / self.likelihood
        )

    def prob_return(self, horizon: int) -> float:
        no_return_posterior = ExactPosterior(
            self.params, self.recency, self.frequency, self.n + horizon
        )
        return float(1 - no_return_posterior.likelihood / self.likelihood)

    def mean_usage(self) -> float:
        return float(self._evidence(times_use=1) / self.likelihood)

    def mean_leave(self) -> float:
        return float(self._evidence(times_leave=1) / self.likelihood)

    def _evidence(self, times_use: int = 0, times_leave: int = 0) -> Fraction:
        x, n = self.frequency, self.n
        churn_term = sum(
            self._moment(x + times_use, s - x, 1 + times_leave, s)
            for s in range(self.recency, n)
        )
        return self._moment(x + times_use, n - x, times_leave, n) + churn_term

    def _moment(
        self, active_days: int, inactive_days: int, churned: int, survived_days: int
    ) -> Fraction:
        def beta_moment(a, b, i, j):
            return Fraction(
                _rising_factorial(a, i) * _rising_factorial(b, j),
                _rising_factorial(a + b, i + j),
            )

        alpha, beta, gamma, delta = self.params
        return beta_moment(alpha, beta, active_days, inactive_days) * beta_moment(
            gamma, delta, churned, survived_days
        )


def _rising_factorial(start, count: int):
    return math.prod(start + step for step in range(count))


def log_likelihood(params, recency: int, frequency: int, n: int) -> float:
    alpha, beta, gamma, delta = params

    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_prob(survived_days, churned):
        usage_term = log_beta(
            alpha + frequency, beta + (survived_days - frequency)
        ) - log_beta(alpha, beta)
        return (
            usage_term
            + log_beta(gamma + churned, delta + survived_days)
            - log_beta(gamma, delta)
        )

    terms = [
        log_prob(n, 0),
        *(log_prob(survived_days, 1) for survived_days in range(recency, n)),
    ]
    max_term = max(terms)
    return max_term + math.log(sum(math.exp(term - max_term) for term in terms))


def objective(params, patterns, penalizer: float = 0.01) -> float:
    """Return the L2-penalized mean negative log-likelihood over (recency, frequency, n, n_clients) rows."""
    total = sum(
        n_clients * log_likelihood(params, *pattern) for *pattern, n_clients in patterns
    )
    return penalizer * sum(value**2 for value in params) - total / sum(
        row[-1] for row in patterns
    )


def assert_local_minimum(params, patterns, penalizer: float = 0.01) -> None:
    """Assert that perturbing any one parameter by 0.01% does not lower the objective."""
    params = list(params)
    baseline = objective(params, patterns, penalizer)
    for index in range(4):
        for factor in (0.9999, 1.0001):
            perturbed = [*params[:index], params[index] * factor, *params[index + 1 :]]
            assert objective(perturbed, patterns, penalizer) >= baseline - 1e-12, (
                params,
                index,
                factor,
            )
