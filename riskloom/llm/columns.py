"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    lit,
    sort_array,
    struct,
    transform,
)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column or nested field such as ``row.text`` to string, replacing nulls with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def passthrough_columns(
    keep: Iterable[str], result_names: Iterable[str]
) -> list[Column]:
    """Return the ``keep`` columns, excluding any that a result column replaces."""
    replaced = {name.lower() for name in result_names}
    return [quoted_col(name) for name in keep if name.lower() not in replaced]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by start and then by position in ``kinds``."""
    kind_order = array(*map(lit, kinds))

    def to_sort_key(span: Column) -> Column:
        label = concat_ws(":", span.kind, span.start, span.end)
        return struct(
            span.start, array_position(kind_order, span.kind), label.alias("label")
        )

    return array_join(sort_array(transform(spans, to_sort_key)).label, ",")
