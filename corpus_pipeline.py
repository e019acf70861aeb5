"""Build packed training sequences from raw documents: filter, deduplicate, mask secrets and pack.

Each stage consumes the output of the previous one. All but the last preserve their input columns,
including extra columns of any name. Null text is treated as empty, and empty input yields empty output.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from riskloom.llm.quality_model import QualityModel
from riskloom.llm.quality_rules import STANDARD, build_rule_ledger
from riskloom.llm.secret_scan import mask_secrets, scan_secrets
from riskloom.llm.tokenizing import Vocabulary, tokenizer_file
from riskloom.session import get_or_create_session
from riskloom.sources.tables import load, save_parquet
from riskloom.sources.workspace import new_workspace, temporary_intermediates


def keep_good_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows scoring at least 0.5 under a model fitted on ``labels``, or all rows if none is labelled."""
    model = QualityModel.fit(docs, load(spark, sf_dir, "labels"))
    return (
        model.score(_pack_into_struct(docs), ["row"], "row.text")
        .where(col("score") >= 0.5)
        .select("row.*")
    )


def keep_good_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the standard quality policy. Empty text always fails; duplicates get the same result."""
    return (
        build_rule_ledger(_pack_into_struct(docs), ["row"], text_column="row.text")
        .where(STANDARD.keeps())
        .select("row.*")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact duplicates, near duplicates and repeated rows."""
    return drop_near_duplicates(docs)


def mask_owned_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets other than widely copied examples. Keep all rows and update ``n_chars`` where the text changes."""
    nested_df = docs.select(struct("*").alias("row"), "source", "doc_id")
    scanned_df = scan_secrets(
        nested_df, "source", "doc_id", ["row"], text_column="row.text"
    )
    row, masked_text = col("row"), col("masked")
    masked_row = row.withField("text", masked_text).withField(
        "n_chars", length(masked_text).cast("long")
    )
    masked_df = scanned_df.withColumn("masked", mask_secrets(row.text, col("secrets")))
    return masked_df.select(
        when(masked_text != row.text, masked_row).otherwise(row).alias("row")
    ).select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each input row, with its token ids, checksum and position in a 2048-token sequence."""
    pieces_df = split_into_pieces(
        docs, Vocabulary(tokenizer_file("byte_bpe_50k.json")), end_id=0
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_by_classifier),
    ("quality_rules", keep_good_by_rules),
    ("near_duplicates", keep_one_of_each_class),
    ("secret_scan", mask_owned_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared workspace.

    Stage outputs are retained; a stage's intermediate tables are deleted before the next stage starts.
    """
    workspace = new_workspace(spark, "corpus-pipeline")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_intermediates():
            docs = save_parquet(stage(spark, docs, sf_dir), workspace / name)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new Parquet folder, which gets one row per sequence"
    )
    arguments = parser.parse_args()
    assemble_sequences(run(get_or_create_session(), arguments.data)).write.parquet(
        arguments.output
    )


def _pack_into_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct so that output columns cannot overwrite them."""
    return docs.select(struct("*").alias("row"))


if __name__ == "__main__":
    main()
