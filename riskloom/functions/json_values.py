"""Extract JSON fields with strict type checking.

With primitive types, ``from_json`` coerces ``17`` to ``"17"`` and can't distinguish a missing field from
one of the wrong type. Fields are therefore parsed as variants, which preserve the original JSON type.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def object_schema(members: Iterable[str], **nested_schemas: str) -> str:
    """Build a JSON object's DDL schema, with a variant per member and the given schema for each nested object."""
    field_types = dict.fromkeys(members, "variant") | nested_schemas
    return f"struct<{', '.join(f'`{name}`: {field_type}' for name, field_type in field_types.items())}>"


def is_present(member: str) -> Column:
    """Check that the field at path ``member``, e.g. ``record.amt``, exists and is not JSON ``null``."""
    return expr(f"{member} IS NOT NULL AND NOT is_variant_null({member})")


def json_string(member: str) -> Column:
    return expr(
        f"IF(schema_of_variant({member}) = 'STRING', try_cast({member} AS string), NULL)"
    )


def json_integer(member: str) -> Column:
    return expr(
        f"IF(schema_of_variant({member}) = 'BIGINT', try_cast({member} AS bigint), NULL)"
    )


def json_number(member: str) -> Column:
    # Strings and booleans are the only non-numeric JSON types that can be cast to double.
    return expr(
        f"IF(schema_of_variant({member}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({member} AS double))"
    )


def json_class(member: str) -> Column:
    """Extract a numeric 0 or 1 class label as an integer, returning null for any other value."""
    number = json_number(member)
    return when(number.isin(0.0, 1.0), number.try_cast("int"))
