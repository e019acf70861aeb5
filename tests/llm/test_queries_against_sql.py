import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows, records, run_sql

CASES = [
    (queries.quality_rule_verdicts, queries_sql.RULE_VERDICTS),
    (queries.quality_rule_ablations, queries_sql.RULE_ABLATIONS),
]


@pytest.fixture
def odd_dir(tmp_path) -> str:
    """Return a data directory with edge-case texts and random texts on both sides of the rule thresholds."""
    rng = random.Random(0)
    fragments = [
        "ab ",
        "ab\n",
        "ÉTÉ ",
        "é",
        "123 ",
        "#",
        "\n- ",
        "\n\x0b•\t",
        "...\n",
        "…\n",
        "\r\n",
        " ",
        "🙂",
    ]
    random_texts = (
        "".join(rng.choices(rng.sample(fragments, 4), k=n % 60)) for n in range(600)
    )
    texts = [*(text for _, text in EDGE_CASE_ROWS), *random_texts]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, request, job, sql, tables):
    input_dir = request.getfixturevalue(tables)
    assert_same_rows(records(job(spark, input_dir)), run_sql(sql, input_dir))
