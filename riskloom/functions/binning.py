"""Binning of numeric values into named ranges, and ordinal encoding."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnan,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)


@dataclass(frozen=True)
class Bin:
    """The half-open interval ``[lower, upper)``. An edge of ``None`` is unbounded."""

    name: str
    code: int
    lower: float | None = None
    upper: float | None = None

    def __post_init__(self):
        if (
            self.lower is not None
            and self.upper is not None
            and self.lower >= self.upper
        ):
            raise ValueError(
                f"bin {self.name!r} is empty: {self.lower} is not below {self.upper}"
            )

    def holds(self, value: Column) -> Column:
        # Spark orders NaN above every number, so exclude it explicitly when there is no upper bound.
        below_upper = (
            value.isNotNull() & ~isnan(value)
            if self.upper is None
            else value < self.upper
        )
        return (
            below_upper if self.lower is None else below_upper & (value >= self.lower)
        )


# Cohort bins used for both training and serving.
COHORTS = {
    "customer_age": (
        Bin("Youth", 0, upper=30),
        Bin("Young-Adult", 1, 30, 45),
        Bin("Middle-Aged", 2, 45, 65),
        Bin("Senior", 3, lower=65),
    ),
    "transaction_hour": (
        Bin("Night", 3, upper=6),
        Bin("Morning", 0, 6, 12),
        Bin("Afternoon", 1, 12, 17),
        Bin("Evening", 2, 17, 22),
        Bin("Night", 3, lower=22),
    ),
    "distance_to_merchant": (
        Bin("Close", 0, upper=10),
        Bin("Moderate", 1, 10, 80),
        Bin("Far", 2, lower=80),
    ),
}


def bins_from_settings(
    ranges: Mapping[str, Sequence[float]], codes: Mapping[str, int]
) -> list[Bin]:
    """Build bins from ``{name: [lower, upper]}`` and ``{name: code}``. ``[lower]`` alone has no upper bound."""
    for name, edges in ranges.items():
        if len(edges) not in (1, 2):
            raise ValueError(f"bin {name!r} needs one or two edges, not {list(edges)}")
        if name not in codes:
            raise ValueError(f"bin {name!r} has no code")
    return [Bin(name, codes[name], *edges) for name, edges in ranges.items()]


def bin_name(value: Column, bins: Sequence[Bin]) -> Column:
    """Return the name of the first bin containing the value, or null if none matches."""
    return coalesce(
        *(when(candidate.holds(value), candidate.name) for candidate in bins)
    )


def bin_code(value: Column, bins: Sequence[Bin]) -> Column:
    """Return the code of the first bin containing the value, or null if none matches."""
    return coalesce(
        *(when(candidate.holds(value), candidate.code) for candidate in bins)
    )


def ordinal_code(label: Column, codes: Mapping[str, int]) -> Column:
    """Look up the label in ``codes``, returning null for unknown labels."""
    return try_element_at(
        map_from_arrays(lit(list(codes)), lit(list(codes.values()))), label
    )
