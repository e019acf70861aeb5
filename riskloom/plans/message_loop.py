"""End-to-end messaging pipeline: publish payments, consume and score them, and reconcile the predictions."""

from datetime import datetime

from pyspark.sql import DataFrame

from riskloom.models.bundle import ScoringBundle
from riskloom.operators.messages import parse_predictions, parse_payment_events
from riskloom.operators.monitoring import (
    outcome_summary,
    prediction_totals,
    reconcile,
    riskiest_predictions,
)
from riskloom.plans.publishing import publish_payments, make_topic_sender
from riskloom.schemas import ARRIVAL_ORDER
from riskloom.sources.files import Location, write_metrics_report
from riskloom.sources.tables import save_parquet
from riskloom.sources.topics import read_payloads
from riskloom.sources.workspace import materialize
from riskloom.streaming.scoring import Scorer

# Prediction fields used by analytics and reconciliation. The rest are pruned to avoid converting them.
_PREDICTION_COLUMNS = (
    "has_prediction",
    "event_id",
    "cc_num",
    "category",
    "amount",
    "prediction",
    "action",
    "probability",
)


def run_message_loop(
    payments: DataFrame,
    bundle: ScoringBundle,
    folder: Location,
    sent_at: datetime | None = None,
) -> DataFrame:
    """Run the pipeline and return one row per published event, with its true label, prediction and ``outcome``.

    After publishing, every stage reads only from the two topics. Rerunning on the same folder
    does not republish, and resumes scoring where it stopped.
    """
    topic = folder / "transaction_messages.parquet"
    if not (topic / "_SUCCESS").exists():
        write_metrics_report(
            folder,
            "publishing",
            {
                "messages_sent": publish_payments(
                    payments, make_topic_sender(topic), sent_at
                )
            },
        )
    scorer = Scorer(folder / "scoring", bundle)
    scorer.catch_up(topic)

    predictions_df = materialize(
        parse_predictions(scorer.predictions.read()).select(
            *ARRIVAL_ORDER, *_PREDICTION_COLUMNS
        ),
        "decisions",
    )
    riskiest_payments = [
        payment.asDict() for payment in riskiest_predictions(predictions_df).collect()
    ]
    write_metrics_report(
        folder,
        "analytics",
        {
            **prediction_totals(predictions_df).first().asDict(),
            "riskiest": riskiest_payments,
        },
    )

    outcomes_df = reconcile(
        parse_payment_events(read_payloads(topic)),
        predictions_df,
        details=["probability", "action"],
    )
    outcomes_df = save_parquet(
        outcomes_df, folder / "outcomes.parquet", mode="overwrite"
    )
    write_metrics_report(
        folder, "reconciliation", outcome_summary(outcomes_df).first().asDict()
    )
    return outcomes_df
