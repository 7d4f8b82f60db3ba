"""Maintain the SCD Type 2 station history from a stream of station snapshot rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.operators.dimensions import (
    EXCLUDED_STATION_CODES,
    filter_valid_stations,
)
from gaugehouse.operators.history import STATIONS, replay_snapshots, roll_back_history
from gaugehouse.operators.merge import merge_into
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.batches import MicroBatch, start


def maintain_station_history(
    warehouse: Warehouse,
    list_rows: DataFrame,
    every: str | None = None,
    excluded: Sequence[str] = EXCLUDED_STATION_CODES,
) -> StreamingQuery:
    """Keep ``stream.station_history`` as if all lists had come whole and in order.

    Rows are archived by list. The history is then rewound to before the earliest list that the
    batch touched, usually just the newest, and the archived lists from there on are replayed.
    """
    snapshot_table = warehouse.table("stream.station_lists")
    history_table = warehouse.table("stream.station_history")

    def process_batch(batch: MicroBatch) -> None:
        affected_days = merge_into(
            snapshot_table,
            batch.rows,
            lambda existing_df, batch_df: existing_df.unionByName(batch_df).distinct(),
        )
        if affected_days:
            earliest_day = min(affected_days)
            snapshots = snapshot_table.read(
                {day for day in snapshot_table.days() if day >= earliest_day}
            )
            history_table.overwrite(
                replay_snapshots(
                    snapshots,
                    STATIONS,
                    roll_back_history(history_table.read(), earliest_day),
                )
            )

    return start(
        "station_history",
        filter_valid_stations(list_rows, excluded),
        warehouse,
        process_batch,
        every,
    )
