"""The beta-geometric / beta-Bernoulli (BG/BB) retention model as Spark SQL expressions.

Each day after its first, a client churns permanently with probability ``th ~ Beta(gamma, delta)`` and otherwise is
active with probability ``p ~ Beta(alpha, beta)`` (Fader, Hardie and Shang, "Customer-Base Analysis in a
Discrete-Time Noncontractual Setting", Marketing Science 29(6), 2010).

Every expression describes a *state*: a client known to be alive ``age`` days after its first day and active on
``frequency`` of those days. The expressions reference these two names and ``alpha``, ``beta``, ``gamma`` and
``delta``. Given a state, both posteriors are also Beta distributions, so each additional day contributes a simple
ratio, and the expressions fold these ratios over days. They sum only positive terms and need no special functions,
which keeps them numerically stable for extreme parameters and at ``gamma = 1``, where the closed forms divide by zero.
"""

from __future__ import annotations

from typing import NamedTuple

from stillhere.functions.terms import literal
from stillhere.params import PARAM_NAMES, ModelParams

# Posterior means of p and th given the state.
USAGE_RATE = "((alpha + frequency) / (alpha + beta + age))"
CHURN_RATE = "(gamma / (gamma + delta + age))"

# Probabilities for the day after age `s`, given that the client is alive and has had no further active days.
_P_CHURN = "(gamma / (gamma + delta + s))"
_P_SURVIVE = "((delta + s) / (gamma + delta + s))"
_P_ACTIVE = "((alpha + frequency) / (alpha + beta + s))"
_P_INACTIVE = "((beta + (s - frequency)) / (alpha + beta + s))"


class Recurrence(NamedTuple):
    """Scalar and array expressions for a quantity defined by a recurrence over consecutive ages."""

    # Value for the single state given by ``frequency`` and ``age``.
    at_age: str
    # Array of values for ages ``frequency`` to ``max_age``, computed in one pass.
    by_age: str


def param_exprs(params: ModelParams) -> list[str]:
    """Return ``selectExpr`` expressions for the four parameter columns."""
    return [f"{literal(value)} AS {name}" for name, value in zip(PARAM_NAMES, params)]


def log_reach() -> Recurrence:
    """Return the log probability that a new client reaches the state through one specific activity sequence.

    The order of days does not matter, so this uses the sequence with all active days first.
    """
    active_log_prob = _sum_between(
        "0", "int(frequency)", f"ln({_P_SURVIVE} * (alpha + s) / (alpha + beta + s))"
    )
    inactive_day_log_prob = f"ln({_P_SURVIVE} * {_P_INACTIVE})"
    merge_expr = f"(path, s) -> concat(path, array(element_at(path, -1) + {inactive_day_log_prob}))"
    return Recurrence(
        at_age=f"({active_log_prob} + {_sum_between('int(frequency)', 'age', inactive_day_log_prob)})",
        by_age=_scan_ages("int(frequency)", "max_age", active_log_prob, merge_expr),
    )


def state_probability() -> str:
    """Return the probability that a new client reaches the state by any of ``age`` choose ``frequency`` sequences."""
    log_binomial = _sum_between("0", "int(frequency)", "ln((age - s) / (s + 1))")
    return f"exp({log_binomial} + {log_reach().at_age})"


def silent_churn_probability() -> Recurrence:
    """Return the probability of churning with no further activity, no later than the day after age ``max_age``."""
    return _build_silent_churn_recurrence(_P_CHURN)


def silent_churn_usage_moment() -> Recurrence:
    """Return ``silent_churn_probability`` times the mean of ``p`` conditional on that outcome."""
    return _build_silent_churn_recurrence(f"{_P_CHURN} * {_P_ACTIVE}")


def silent_churn_rate_moment() -> Recurrence:
    """Return ``silent_churn_probability`` times the mean of ``th`` conditional on that outcome."""
    return _build_silent_churn_recurrence(
        f"{_P_CHURN} * (gamma + 1) / (gamma + delta + 1 + s)"
    )


def survival(days: int | str) -> str:
    """Return the probability of surviving ``days`` more days."""
    return _fold_next_days(days, "1D", f"{_P_SURVIVE} * later")


def expected_active_days(days: int | str) -> str:
    """Return the expected number of active days in the next ``days`` days."""
    expected_days_alive = _fold_next_days(days, "0D", f"{_P_SURVIVE} * (1 + later)")
    return f"({USAGE_RATE} * {expected_days_alive})"


def return_chance(days: int | str, unobserved: str = "0") -> str:
    """Return the probability of any activity in the next ``days`` days, treating ``unobserved`` past days as unknown."""
    return_numerator = (
        f"alpha + frequency + (beta + (s - {unobserved} - frequency)) * later"
    )
    probability = _fold_next_days(
        days,
        "0D",
        f"{_P_SURVIVE} * ({return_numerator}) / (alpha + beta + (s - {unobserved}))",
    )
    return f"least(1D, {probability})"


def _sum_between(start: str, stop: str, term: str) -> str:
    """Sum ``term`` over ``s`` from ``start`` (inclusive) to ``stop`` (exclusive)."""
    ages = f"slice(sequence({start}, {stop}), 1, {stop} - {start})"
    return f"aggregate({ages}, 0D, (total, s) -> total + {term})"


def _build_silent_churn_recurrence(churn_term: str) -> Recurrence:
    def build_step(next_value: str) -> str:
        return f"{churn_term} + {_P_SURVIVE} * {_P_INACTIVE} * {next_value}"

    merge_expr = f"(later, s) -> concat(array({build_step('later[0]')}), later)"
    return Recurrence(
        at_age=f"aggregate(sequence(max_age, age), 0D, (later, s) -> {build_step('later')})",
        by_age=_scan_ages("max_age", "int(frequency)", "0D", merge_expr),
    )


def _scan_ages(start: str, stop: str, initial_value: str, merge_expr: str) -> str:
    """Accumulate an array from ``initial_value``, adding one value per age, and drop the entry beyond ``max_age``."""
    return f"aggregate(sequence({start}, {stop}), array({initial_value}), {merge_expr}, grown -> slice(grown, 1, size(grown) - 1))"


def _fold_next_days(days: int | str, initial_value: str, step_expr: str) -> str:
    """Fold ``step_expr`` over the next ``days`` days in reverse order."""
    if isinstance(days, int) and days < 0:
        raise ValueError(f"a horizon cannot be negative, got {days}")
    return f"aggregate(slice(sequence(age + {days}, age), 2, {days}), {initial_value}, (later, s) -> {step_expr})"
