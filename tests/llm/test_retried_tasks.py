"""Tests for task retries: each Python task fails once, after processing its input and before Spark commits it."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from riskloom.llm import queries
from riskloom.sources.workspace import get_checkpoint_dir
from tests.llm.corpus import to_sorted_tuples
from tests.llm.test_packing import build_packed_sequences


@pytest.fixture
def both_runs(spark, data_root, monkeypatch):
    """Return a function that collects a job's rows normally, then with each mapInArrow task failing once."""
    input_dir = str(data_root / "sf0.001")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow
    retry_count = spark.sparkContext.accumulator(0)

    def map_and_fail_once(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("this attempt is lost on purpose")
            retry_count.add(1)

        return original_map_in_arrow(df, fail_first_attempt, schema)

    def run(job) -> tuple[list, list]:
        baseline_rows = job(spark, input_dir).collect()
        monkeypatch.setattr(dataframe_cls, "mapInArrow", map_and_fail_once)
        retried_rows = job(spark, input_dir).collect()
        assert baseline_rows and retry_count.value
        return baseline_rows, retried_rows

    return run


@pytest.mark.parametrize(
    "job", [queries.stored_token_ids, queries.duplicate_classes, queries.quality_scores]
)
def test_failed_task_attempts_do_not_affect_results(both_runs, job):
    baseline_rows, retried_rows = both_runs(job)
    assert to_sorted_tuples(retried_rows) == to_sorted_tuples(baseline_rows)


def test_retried_pipeline_packs_same_chunks_and_leaves_only_stage_outputs(
    spark, both_runs
):
    scratch_dir = get_checkpoint_dir(spark) / "riskloom"
    existing_runs = set(scratch_dir.children())
    baseline_rows, retried_rows = both_runs(corpus_pipeline.run)

    assert to_sorted_tuples(row[:5] for row in retried_rows) == to_sorted_tuples(
        row[:5] for row in baseline_rows
    )
    assert build_packed_sequences(retried_rows, 2048)
    stages = sorted(name for name, _ in corpus_pipeline.STAGES)
    assert [
        (scratch_dir / run).children()
        for run in set(scratch_dir.children()) - existing_runs
    ] == [stages, stages]
