"""Batch analytics over a stored prediction topic."""

import logging

from pyspark.sql import DataFrame

from riskloom.operators.messages import parse_predictions
from riskloom.operators.monitoring import prediction_totals
from riskloom.sources.files import Location
from riskloom.sources.tables import create_small_dataframe
from riskloom.sources.topics import read_payloads

log = logging.getLogger(__name__)


def summarize_predictions(topic: Location) -> DataFrame:
    """Aggregate the topic from its earliest offsets into one row of totals. Warn if no message holds a prediction."""
    totals_df = prediction_totals(parse_predictions(read_payloads(topic)))
    metrics = totals_df.first()
    if not metrics["scored_count"]:
        log.warning(
            "none of the %d messages in %s can be parsed as a prediction",
            metrics["skipped_count"],
            topic,
        )
    return create_small_dataframe(topic.spark, [metrics], totals_df.schema.toDDL())
