"""A streaming sink that merges micro-batches into a ``KeyedTable``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formcast.sources.keyed_table import KeyedTable, MergeFunction, take_changes


@dataclass(frozen=True)
class MergeSink:
    """Merges a stream of changes into a target table using a merge function.

    Spark checkpoints offsets and state in ``progress_dir`` and replays the last micro-batch after
    an interruption. Every merge function is idempotent, so no rows are lost or duplicated.
    """

    changes: DataFrame
    table: KeyedTable
    progress_dir: str
    resolve: MergeFunction = take_changes

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with an interval such as ``5 minutes``, or ``availableNow`` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", self.progress_dir)
            .foreachBatch(lambda batch_df, _: self.table.merge(batch_df, self.resolve))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Merge all available input and return the updated table."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read()
