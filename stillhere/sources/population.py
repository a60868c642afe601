"""Population filters that select the activity rows a job processes."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType

from stillhere.functions.terms import quoted
from stillhere.schemas import N_BUCKETS

SampleIds = int | str | Iterable[int | str] | None
Values = int | str | Iterable[object] | None


def parse_sample_ids(sample_ids: SampleIds) -> tuple[int, ...]:
    """Parse and validate one or more sample ids, given as integers or digit strings. Empty means no filter."""
    if sample_ids is None:
        return ()
    if isinstance(sample_ids, str) or not isinstance(sample_ids, Iterable):
        sample_ids = [sample_ids]
    buckets = set()
    for sample_id in sample_ids:
        is_digit_string = (
            isinstance(sample_id, str) and sample_id.isascii() and sample_id.isdigit()
        )
        is_integer = isinstance(sample_id, Integral) and not isinstance(sample_id, bool)
        if not (is_digit_string or is_integer) or not 0 <= int(sample_id) < N_BUCKETS:
            raise ValueError(
                f"a sample id must be a whole number in 0..{N_BUCKETS - 1}, got {sample_id!r}"
            )
        buckets.add(int(sample_id))
    return tuple(sorted(buckets))


@dataclass(frozen=True)
class Population:
    """Filters on activity rows. Strings must match exactly; ``None`` or an empty list disables a filter.

    ``where`` maps any source column to its allowed values; a ``None`` among those values matches null.
    An entry in ``where`` overrides the other settings for that column.
    """

    app_name: str | None = "Desktop"
    channel: str | None = "release"
    sample_ids: SampleIds = ()
    countries: str | Iterable[str] | None = ()
    where: Mapping[str, Values] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "countries", _sorted_distinct(self.countries))
        object.__setattr__(self, "sample_ids", parse_sample_ids(self.sample_ids))
        object.__setattr__(
            self,
            "where",
            {column: _sorted_distinct(values) for column, values in self.where.items()},
        )

    @classmethod
    def of(cls, where: Mapping[str, Values]) -> Population:
        """Create a population filtered only by ``where``, without the default application and channel filters."""
        return cls(app_name=None, channel=None, where=where)

    @classmethod
    def covering(cls, populations: Iterable[Population]) -> Population:
        """Return a superset of ``populations`` that filters only on the columns they all filter on."""
        filters = [population.allowed for population in populations]
        common_columns = set.intersection(*map(set, filters))
        return cls.of(
            {
                column: [value for allowed in filters for value in allowed[column]]
                for column in common_columns
            }
        )

    @property
    def allowed(self) -> dict[str, tuple]:
        """The allowed values for each filtered column."""
        base_filters = {
            "app_name": _sorted_distinct(self.app_name),
            "channel": _sorted_distinct(self.channel),
            "country": self.countries,
            "sample_id": self.sample_ids,
        }
        return {
            column: values
            for column, values in {**base_filters, **self.where}.items()
            if values
        }

    def admits(self, df: DataFrame) -> Column:
        """Build the population's filter predicate. Columns are compared without casts to allow predicate pushdown."""
        predicates = []
        for name, values in self.allowed.items():
            column, is_string = df[quoted(name)], isinstance(
                df.schema[name].dataType, StringType
            )
            is_allowed = column.isin(
                [
                    str(value) if is_string else value
                    for value in values
                    if value is not None
                ]
            )
            predicates.append(
                is_allowed | column.isNull() if None in values else is_allowed
            )
        return reduce(operator.and_, predicates, lit(True))

    def __str__(self) -> str:
        """Serialize the filters as canonical JSON, to be recorded with persisted state."""
        return json.dumps(self.allowed, sort_keys=True, default=str)


def _sorted_distinct(values: Values) -> tuple:
    if values is None:
        return ()
    if isinstance(values, str) or not isinstance(values, Iterable):
        return (values,)
    return tuple(sorted(set(values), key=repr))


ALL_SAMPLES = Population()
