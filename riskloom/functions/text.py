"""String normalization for category and gender values."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, translate, upper

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def trim_ascii(text: Column) -> Column:
    return btrim(text, lit(ASCII_WHITE_SPACE))


def canonical_category(category: Column) -> Column:
    """Trim and lowercase the category, replacing each space, ampersand and slash with an underscore."""
    return translate(lower(trim_ascii(category)), " &/", "___")


def canonical_gender(gender: Column) -> Column:
    return upper(trim_ascii(gender))
