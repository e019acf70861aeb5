"""Run preparation, training and stream scoring in sequence under one run id."""

import logging

from pyspark.sql import DataFrame

from riskloom.models.bundle import ScoringBundle
from riskloom.models.families import ModelSpec
from riskloom.plans.preparation import PreparationSettings, prepare
from riskloom.plans.training import PRODUCTION_MODEL, TRAINING_OUTPUTS, train
from riskloom.sources.files import Location
from riskloom.sources.run_store import (
    DATA_ARTIFACTS_DIR,
    INFERENCE_ARTIFACTS_DIR,
    MODEL_ARTIFACTS_DIR,
    RunStore,
    find_incomplete_outputs,
)
from riskloom.streaming.scoring import Scorer

log = logging.getLogger(__name__)


def retrain_and_score(
    payments: DataFrame,
    messages: DataFrame,
    root: Location,
    run_id: str | None = None,
    settings: PreparationSettings = PreparationSettings(),
    spec: ModelSpec = PRODUCTION_MODEL,
) -> Scorer:
    """Prepare ``payments``, train on them, then score the available ``messages`` with the saved model.

    Each stage validates its outputs before the next starts. Rerunning with the same ``run_id``
    skips completed stages and resumes the stream where it stopped.
    """
    run_id = run_id or RunStore(root, DATA_ARTIFACTS_DIR).new_run_id()
    log.info("running all stages as run %s", run_id)
    prepared = prepare(payments, root, settings, run_id)
    if find_incomplete_outputs(
        RunStore(root, MODEL_ARTIFACTS_DIR).folder(run_id), TRAINING_OUTPUTS
    ):
        train(prepared, root, spec, run_id=run_id)
    scorer = Scorer(
        RunStore(root, INFERENCE_ARTIFACTS_DIR).folder(run_id),
        ScoringBundle.from_store(root, run_id),
    )
    scorer.drain(messages)
    return scorer
