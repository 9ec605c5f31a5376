"""A streaming DataFrame paired with its ``foreachBatch`` handler.

No job drops late rows, so streaming state could never be evicted. The queries are therefore stateless: each
micro-batch is written to time-partitioned tables, and the affected results are recomputed from those tables.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kilocast.session import get_file_listing_settings, session_defaults
from kilocast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job that is ready to start.

    ``store`` is called with each micro-batch and a label unique to that batch. Spark reprocesses the last batch
    after a restart, so ``store`` must be idempotent: it either upserts, or appends with the label, which commits
    only once. ``settings`` are Spark config defaults, applied only where the session has not set them.
    """

    name: str
    warehouse: Warehouse
    rows: DataFrame
    store: Callable[[DataFrame, str], object]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. Keyword arguments go to ``DataStreamWriter.trigger``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.store(batch, f"{self.name}.{batch_id}")

        writer = (
            self.rows.writeStream.outputMode("append")
            .option("checkpointLocation", self.warehouse.checkpoint_path(self.name))
            .foreachBatch(process_batch)
        )
        with session_defaults(self.rows.sparkSession, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        # A file source lists its directories on every trigger, using its own session's config at that time.
        spark = self.rows.sparkSession
        with session_defaults(spark, get_file_listing_settings(spark)):
            self.start(availableNow=True).awaitTermination()
