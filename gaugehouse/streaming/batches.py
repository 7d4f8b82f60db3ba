"""Start streaming queries and apply their micro-batches with exactly-once semantics."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.errors import OutOfOrderRunError
from gaugehouse.files import Folder
from gaugehouse.sources.table import Day, Progress, Table
from gaugehouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. On restart, Spark replays the last uncommitted batch."""

    stream: str
    checkpoint_id: str
    number: int
    rows: DataFrame

    def once(
        self, table: Table, write_fn: Callable[[Progress], set[Day]]
    ) -> set[Day] | None:
        """Call ``write_fn`` unless this batch has already been committed to ``table``.

        ``write_fn`` must commit the progress passed to it. A new checkpoint resets batch IDs to 0
        and reprocesses the input, so a table only accepts batches from its original checkpoint.
        Idempotent writes, such as upserts, do not need this guard.
        """
        progress_key = f"stream.{self.stream}"
        last_batch_id = table.progress(progress_key)
        stored_checkpoint_id = table.progress(f"{progress_key}.checkpoint")
        if last_batch_id is not None and (
            stored_checkpoint_id != self.checkpoint_id or last_batch_id > self.number
        ):
            raise OutOfOrderRunError(
                f"the checkpoint of {progress_key} does not match its table; was it lost?"
            )
        if last_batch_id == self.number:
            return None
        return write_fn(
            {
                progress_key: self.number,
                f"{progress_key}.checkpoint": self.checkpoint_id,
            }
        )


def start(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    batch_handler: Callable[[MicroBatch], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointed in the warehouse alongside its tables.

    ``every`` is the trigger interval, such as "10 minutes". If omitted, the query processes all
    available input and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint = Folder(warehouse.spark, warehouse.path("checkpoints", name))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            MicroBatch(
                name,
                json.loads(checkpoint.read_text("metadata"))["id"],
                batch_id,
                batch_df,
            )
        )

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint.location)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
