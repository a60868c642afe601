"""The four parameters of the retention model."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Row

PARAM_NAMES = ("alpha", "beta", "gamma", "delta")
PARAM_COLUMNS = ", ".join(f"{name} double" for name in PARAM_NAMES)


@dataclass(frozen=True)
class ModelParams:
    """Priors for a client's daily probabilities: Beta(alpha, beta) for usage and Beta(gamma, delta) for churn."""

    alpha: float
    beta: float
    gamma: float
    delta: float

    def __post_init__(self) -> None:
        for name in PARAM_NAMES:
            value = float(getattr(self, name))
            if not 0 < value < math.inf:
                raise ValueError(f"{name} must be positive and finite, got {value}")
            object.__setattr__(self, name, value)

    @classmethod
    def from_row(cls, row: Row) -> ModelParams:
        return cls(*(row[name] for name in PARAM_NAMES))

    def __iter__(self) -> Iterator[float]:
        return iter((self.alpha, self.beta, self.gamma, self.delta))

    def logs(self) -> np.ndarray:
        """Return the parameters in log space, where the optimizer searches."""
        return np.log([*self])

    def penalty(self, penalizer: float) -> float:
        """Return the L2 regularization term added to the loss to keep the parameters small."""
        return penalizer * sum(value * value for value in self)


# Default initial parameters and L2 regularization strength for model fitting.
DEFAULT_INITIAL_PARAMS = ModelParams(0.387, 0.912, 0.102, 1.504)
DEFAULT_PENALIZER = 0.01
