"""Base class for streaming jobs, handling table paths, checkpoints and query execution."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from catalytics.sources import files


class StreamJob(ABC):
    """A streaming job whose micro-batches update tables in ``folder``.

    A job restarted on the same folder resumes from its checkpoint, and Spark replays the
    interrupted batch. Writes are keyed by batch ID, so those already committed are skipped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of transformed rows to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last processed batch."""

    def start(
        self, stream_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start with trigger interval ``every`` (e.g. '1 minute'), or run until caught up if unset.

        The first run fixes the number of state store partitions to the session's shuffle
        partition count, so configure that for the expected state size.
        """
        return [self._launch(self.prepare(stream_df), self.store, "progress", every)]

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        for query in self.start(stream_df):
            query.awaitTermination()
        return self.result()

    def path(self, name: str) -> str:
        """Return the path of a table or other entry in the job's folder."""
        return files.join(self.folder, name)

    def _launch(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        checkpoint_name: str,
        every: str | None,
    ) -> StreamingQuery:
        may_be_retry = files.exists(self.spark, self.path(checkpoint_name))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_retry
            if may_be_retry:
                # Spark commits state only if the batch is consumed, and a retry may skip all writes.
                batch_df.write.format("noop").mode("append").save()
                may_be_retry = False
            write_batch(batch_df, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.path(checkpoint_name))
            .trigger(**trigger)
            .start()
        )
