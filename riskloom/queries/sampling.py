"""Reproducible sampling, splitting and class balancing of deduplicated payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.operators import splits
from riskloom.operators.dedup import distinct_payments
from riskloom.schemas import LABEL
from riskloom.sources.files import write_metrics_report
from riskloom.sources.tables import load_payments, observe_metrics, save_parquet
from riskloom.sources.workspace import materialize, new_workspace

SAMPLE_COLUMNS = ("row_id", "trans_num", "cc_num", "category", "amt", LABEL)


def sample_fixed_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of exactly 100 payments."""
    return splits.sample_rows(
        load_payments(spark, data_dir).select(*SAMPLE_COLUMNS), 100
    )


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random 10% sample of the payments."""
    return splits.sample_by_fraction(
        load_payments(spark, data_dir).select(*SAMPLE_COLUMNS), 0.1
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split payments 80/20. Existing assignments stay the same when new payments are added."""
    output_dir = new_workspace(spark, "random_split")
    split_df = splits.with_random_split(
        distinct_payments(load_payments(spark, data_dir), LABEL)
    )
    saved_df = save_parquet(split_df, output_dir / "split.parquet")
    distribution = splits.class_distribution(saved_df, "split").collect()
    write_metrics_report(
        output_dir, "split", {"classes": [row.asDict() for row in distribution]}
    )
    return saved_df


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled payments into stratified train, validation and test sets of exact size."""
    output_dir = new_workspace(spark, "stratified_holdout_split")
    payments_df = _load_labelled_payments(spark, data_dir)
    split_col = splits.stratified_split(
        materialize(distinct_payments(payments_df, LABEL), "labels")
    )
    split_df, observation = observe_metrics(
        payments_df.distinct().withColumn("split", split_col),
        splits.split_class_counts(["train", "validation", "test"]),
    )
    saved_df = save_parquet(
        split_df, output_dir / "splits.parquet", folders_by=["split"]
    )
    write_metrics_report(output_dir, "class_counts", observation.get)
    return saved_df.select("row_id", LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled payments to six stratified cross-validation folds."""
    labels_df = materialize(
        distinct_payments(_load_labelled_payments(spark, data_dir), LABEL), "labels"
    )
    return labels_df.withColumn("fold", splits.stratified_fold(labels_df))


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled payments with ``kept`` set for all frauds and 20 random legitimate payments per fraud."""
    output_dir = new_workspace(spark, "undersample_majority")
    payments_df = _load_labelled_payments(spark, data_dir)
    labels_df = materialize(distinct_payments(payments_df, LABEL), "labels")
    sample_mask = splits.undersample_mask(labels_df)
    save_parquet(
        payments_df.where(sample_mask).distinct(), output_dir / "undersampled.parquet"
    )
    count_exprs = splits.class_counts({"before": lit(True), "after": sample_mask})
    write_metrics_report(
        output_dir,
        "class_counts",
        labels_df.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .first()
        .asDict(),
    )
    return labels_df.withColumn("kept", sample_mask)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled payment so that both classes contribute equally to training."""
    labels_df = distinct_payments(_load_labelled_payments(spark, data_dir), LABEL)
    return splits.with_class_weights(
        labels_df, splits.balancing_weight(splits.class_sizes(labels_df))
    )


def _load_labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_payments(spark, data_dir).where(
        col(LABEL).isin(splits.LEGITIMATE, splits.FRAUD)
    )
