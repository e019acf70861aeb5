"""Deduplicate payment events, regardless of how late duplicates arrive."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from riskloom.operators.messages import parse_payment_events
from riskloom.schemas import ARRIVAL_ORDER
from riskloom.sources.files import Location
from riskloom.streaming.replay import OrderedJob
from riskloom.streaming.sinks import BatchLog


class DeduplicationJob(OrderedJob):
    """Writes the first message per ``event_id``, plus all messages without an ID, using the ``event_layout`` schema.

    Duplicates may arrive arbitrarily late, so there is no watermark and the state store retains every ID, but no
    other data. The state determines which IDs in a batch are new; the first message is selected within the batch.
    """

    event_layout: str

    def __init__(self, job_dir: Location):
        super().__init__(job_dir)
        self.events = BatchLog(job_dir / "events.parquet", self.event_layout)

    @abstractmethod
    def decode(self, messages: DataFrame) -> DataFrame:
        """Parse messages and return the valid events, with the columns in ``event_layout``."""

    def write_events(self, events: DataFrame, batch_id: int) -> None:
        """Write any additional outputs derived from a batch's new events. Does nothing by default."""

    def transform(self, messages: DataFrame) -> DataFrame:
        events = self.decode(messages).select(
            *dict.fromkeys([*ARRIVAL_ORDER, *self.events.schema.names])
        )
        new_ids_df = (
            events.select("event_id")
            .dropna()
            .dropDuplicates()
            .withColumn("is_new_id", lit(True))
        )
        return events.withColumn("is_new_id", lit(False)).unionByName(
            new_ids_df, allowMissingColumns=True
        )

    def write_in_order(self, batch: DataFrame, batch_id: int) -> None:
        fallback_key = when(
            col("event_id").isNull(), struct("partition_id", "msg_offset")
        )
        message_struct = when(~col("is_new_id"), struct(*batch.columns))
        grouped_by_event = batch.groupBy("event_id", fallback_key.alias("position"))
        first_messages_df = grouped_by_event.agg(
            F.min(message_struct).alias("first"),
            bool_or("is_new_id").alias("is_new_id"),
        )
        new_events_df = first_messages_df.where("is_new_id OR event_id IS NULL").select(
            "first.*"
        )
        self.write_events(self.events.append(new_events_df, batch_id), batch_id)


class UniqueEvents(DeduplicationJob):
    """Deduplicates payment events, keeping the first to arrive."""

    event_layout = "partition_id bigint, msg_offset bigint, event_id string, trans_num string, cc_num bigint, amt double"

    def decode(self, messages: DataFrame) -> DataFrame:
        return parse_payment_events(messages)

    def result(self) -> DataFrame:
        return self.events.read()
