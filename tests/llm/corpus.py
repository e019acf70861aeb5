"""Small test corpora. All texts, addresses and credentials in these tests are synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "ids",
        "start",
        "length",
        "n_tokens",
        "class_id",
        "key",
        "node",
        "row",
        "spans",
        "secrets",
        "kept",
        "owner",
    ),
    *(
        "score",
        "label",
        "id",
        "n_words",
        "failure_bits",
        "fingerprint",
        "offset",
        "masked",
        "_input_0",
        "a.b",
    ),
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    for word_index in range(num_words):
        word = "".join(rng.choices(string.ascii_lowercase[6:], k=rng.randint(2, 8)))
        separator = " " if word_index % 9 < 8 else rng.choice((". ", ". ", ".\n"))
        parts.append((word if word_index % 9 else word.capitalize()) + separator)
    return "".join(parts).rstrip()


EDGE_CASE_ROWS = [
    (7, None),
    (3, ""),
    (4, " \n\t\r\n "),
    (None, generate_text(30, 1)),
    (None, None),
    (5, generate_text(40, 2)),
    (5, generate_text(40, 2)),
    (5, generate_text(25, 3)),
    (
        -(2**63),
        "It's  naïve,\u00a0 isn't it?\n\n\n🙂 漢字\u2003 e\u0301 ΟΔΟΣ \x00\x1c <|endoftext|>  ",
    ),
    (2**63 - 1, generate_text(30_000, 4)),
    (11, "z" * 20_000),
    (12, "again " * 3000),
    (13, "one"),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, coalesced to three partitions."""
    records = [
        dict(zip(("doc_id", "text", "source"), row), n_chars=len(row[1] or ""))
        for row in rows
    ]
    return make_table(spark, records, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def to_sorted_tuples(rows) -> list:
    return sorted((tuple(row) for row in rows), key=repr)
