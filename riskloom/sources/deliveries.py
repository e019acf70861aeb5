"""Ingestion of payment CSV files with an explicit schema. Records are single-line, so large files are splittable."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, from_csv, when
from pyspark.sql.types import DoubleType, StringType, StructField

from riskloom.schemas import TRANSACTION_SCHEMA
from riskloom.sources.files import Location, write_metrics_report
from riskloom.sources.tables import infer_format, observe_metrics, save_parquet

_FIELD_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "columnNameOfCorruptRecord": "wrong_length",
}

# Read each line as a single field by disabling quoting and using a delimiter that never occurs in text.
_LINE_OPTIONS = {
    "header": True,
    "quote": "",
    "sep": "\uffff",
    "recursiveFileLookup": True,
}

_DECIMAL_NUMBER = r"\A\s*(NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*\z"


class IngestionResult(NamedTuple):
    sound: DataFrame
    quarantined: DataFrame


def read_deliveries(source: Location) -> DataFrame:
    """Read a CSV file or directory into one typed row per line, skipping headers and blank lines.

    ``is_corrupt`` flags lines with the wrong number of fields, or with a malformed or out-of-range
    number. Invalid numbers become null and the other fields keep their values. For corrupt rows,
    ``line_text`` and ``source_file`` hold the raw line and its file path.
    """
    if infer_format(source.require()) != "csv":
        raise ValueError(f"deliveries must be CSV files: {source}")
    if not any(file.size for file in source.data_files()):
        raise ValueError(f"the delivery is empty: {source}")
    lines_df = (
        source.spark.read.schema("line_text string")
        .options(**_LINE_OPTIONS)
        .csv(source.path)
    )

    # Read numbers as strings first: the CSV reader would parse "12d" as 12 and 1e999 as infinity.
    string_schema = ", ".join(
        f"`{name}` string" for name in (*TRANSACTION_SCHEMA.names, "wrong_length")
    )
    parsed_df = lines_df.select(
        "*",
        "_metadata.file_path",
        from_csv("line_text", string_schema, _FIELD_OPTIONS).alias("fields"),
    )
    typed_df = parsed_df.selectExpr(
        "*",
        *(
            f"{_build_cast_sql(field)} AS `{field.name}`"
            for field in TRANSACTION_SCHEMA
        ),
    )
    failed_cast_exprs = [
        f"fields.`{field.name}` IS NOT NULL AND `{field.name}` IS NULL"
        for field in TRANSACTION_SCHEMA
        if field.dataType != StringType()
    ]
    flagged_df = typed_df.withColumn(
        "is_corrupt",
        expr(" OR ".join(["fields.wrong_length IS NOT NULL", *failed_cast_exprs])),
    )
    return flagged_df.select(
        *TRANSACTION_SCHEMA.names,
        "is_corrupt",
        when(col("is_corrupt"), col("line_text")).alias("line_text"),
        when(col("is_corrupt"), col("file_path")).alias("source_file"),
    )


def ingest_deliveries(source: Location, output_dir: Location) -> IngestionResult:
    """Write valid rows to the ``verdict=sound`` partition and corrupt rows to ``verdict=quarantined`` in one pass."""
    is_corrupt = col("is_corrupt")
    records_df, observation = observe_metrics(
        read_deliveries(source),
        {
            "sound_rows": count_if(~is_corrupt),
            "quarantined_lines": count_if(is_corrupt),
        },
    )
    routed_df = records_df.withColumn(
        "verdict", when(is_corrupt, "quarantined").otherwise("sound")
    ).drop("is_corrupt")
    saved_df = save_parquet(
        routed_df, output_dir / "transactions.parquet", folders_by=["verdict"]
    )
    write_metrics_report(output_dir, "ingestion", observation.get)
    return IngestionResult(
        sound=saved_df.where(col("verdict") == "sound").select(
            *TRANSACTION_SCHEMA.names
        ),
        quarantined=saved_df.where(col("verdict") == "quarantined").drop("verdict"),
    )


def _build_cast_sql(field: StructField) -> str:
    raw_col = f"fields.`{field.name}`"
    cast_expr = f"try_cast({raw_col} AS {field.dataType.simpleString()})"
    if field.dataType == DoubleType():
        return f"IF({raw_col} RLIKE r'{_DECIMAL_NUMBER}' AND abs({cast_expr}) != double('inf'), {cast_expr}, NULL)"
    return cast_expr
