"""Feature scalers that are fitted once, saved as JSON and applied to new data without refitting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from riskloom.functions.numbers import as_double
from riskloom.operators.moments import Moments, fit_moments
from riskloom.sources.files import Location

SCALER_FILE = "scaler.json"
SCALING_TYPES = ("standard", "minmax")

_OPTIONS = ("scaling_type", "with_mean", "with_std")


@dataclass(frozen=True)
class Scaler:
    """Scales columns to zero mean and unit variance (``standard``) or to the range 0 to 1 (``minmax``).

    A constant column maps to the midpoint of the scale, 0 or 0.5. Nulls are preserved.
    For standard scaling, ``with_mean`` controls centring and ``with_std`` controls scaling to unit variance.
    """

    moments: Mapping[str, Moments]
    scaling_type: str = "standard"
    with_mean: bool = True
    with_std: bool = True

    def __post_init__(self):
        if self.scaling_type not in SCALING_TYPES:
            raise ValueError(
                f"unknown scaling type {self.scaling_type!r}; use one of {SCALING_TYPES}"
            )

    def apply(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Scale the fitted columns, in place or into ``<column><suffix>``."""
        return df.withColumns(
            {name + suffix: self.scaled(name, as_double(name)) for name in self.moments}
        )

    def scaled(self, name: str, value: Column) -> Column:
        """Scale ``value`` using the statistics fitted for the column ``name``."""
        stats = self.moments[name]
        if self.scaling_type == "standard":
            centred = value - (stats.mean or 0.0) if self.with_mean else value
            if not self.with_std:
                return centred
            return centred / stats.std if stats.std else when(value.isNotNull(), 0.0)
        if stats.min_value == stats.max_value:
            return when(value.isNotNull(), 0.5)
        return (value - stats.min_value) / (stats.max_value - stats.min_value)

    def save(self, directory: Location) -> None:
        """Write ``scaler.json``: the column names, and a parallel list for each statistic."""
        stat_lists = {
            field: [getattr(stats, field) for stats in self.moments.values()]
            for field in Moments._fields
        }
        options = {name: getattr(self, name) for name in _OPTIONS}
        (directory / SCALER_FILE).write_json(
            {**options, "columns_to_scale": list(self.moments), **stat_lists}
        )

    @classmethod
    def load(cls, directory: Location) -> "Scaler":
        return cls.from_document((directory / SCALER_FILE).read_json())

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "Scaler":
        columns = document["columns_to_scale"]
        stat_lists = [
            document.get(field, [None] * len(columns)) for field in Moments._fields
        ]
        moments = {
            name: Moments(*stats)
            for name, *stats in zip(columns, *stat_lists, strict=True)
        }
        return cls(
            moments, **{name: document[name] for name in _OPTIONS if name in document}
        )


def fit_scaler(
    df: DataFrame,
    columns: Sequence[str],
    scaling_type: str = "standard",
    population: bool = False,
) -> Scaler:
    return Scaler(fit_moments(df, columns, population), scaling_type)
