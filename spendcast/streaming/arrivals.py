"""Arrival-order validation for streams that evict state once no later row can change it.

Out-of-order input would make such a stream silently drop or split rows. These checks fail the stream instead, before
it writes the out-of-order batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.errors import CheckFailedError
from spendcast.sources import folders

# A stream position: the arrival time, and a sequence number that breaks ties between rows that arrived together.
ArrivalPosition = tuple[datetime, int]


@dataclass(frozen=True)
class ArrivalTracker:
    """Tracks each micro-batch's high-water mark, stored as the name of an empty file under the `progress` directory."""

    spark: SparkSession
    progress: str

    def check(
        self, batch_df: DataFrame, batch_id: int, sequence_col: str | None = None
    ) -> datetime | None:
        """Call `advance` with the batch's min and max (`arrived_at`, optional `sequence_col`) positions.

        Returns the latest arrival time, or None for an empty batch.
        """
        position = F.struct(
            "arrived_at", F.col(sequence_col) if sequence_col else F.lit(0)
        )
        bounds = [
            tuple(bound)
            for bound in batch_df.agg(F.min(position), F.max(position)).first()
            if bound
        ]
        self.advance(batch_id, bounds)
        return bounds[-1][0] if bounds else None

    def advance(self, batch_id: int, positions: list[ArrivalPosition]) -> None:
        """Record the batch's high-water mark. Replaying a batch is allowed.

        Raises `CheckFailedError` if the batch starts before the previous batch's high-water mark.
        """
        previous_positions = [
            _parse_position(name)
            for name in folders.list_children(self.spark, self._folder(batch_id - 1))
        ]
        if (
            positions
            and previous_positions
            and min(positions) < max(previous_positions)
        ):
            raise CheckFailedError(
                f"batch {batch_id} holds rows that arrived at {min(positions)[0]}, behind the stream's position at "
                f"{max(previous_positions)[0]}; deliver files in order of arrival, or start anew and take them in one batch"
            )
        if positions or previous_positions:
            arrival_time, sequence_number = max(positions + previous_positions)
            folders.touch(
                self.spark,
                f"{self._folder(batch_id)}/{arrival_time.isoformat().replace(':', '')}_{sequence_number}",
            )

    def _folder(self, batch_id: int) -> str:
        return f"{self.progress}/arrivals/{batch_id}"


def track_arrivals(stream_df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Track arrival positions for a query whose watermark drops rows before they reach the sink. Returns an empty
    branch to add to that query, and an accumulator that collects the min and max position read by each task.
    """
    positions_acc = stream_df.sparkSession.sparkContext.accumulator(
        [], AddingAccumulatorParam([])
    )

    def record_arrival_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrival_times = [
            ts
            for batch in batches
            for ts in pc.min_max(batch["arrived_at"]).as_py().values()
            if ts
        ]
        if arrival_times:
            positions_acc.add([(min(arrival_times), 0), (max(arrival_times), 0)])
        yield from ()

    return (
        stream_df.select("arrived_at").mapInArrow(
            record_arrival_bounds, "arrived_at timestamp_ntz"
        ),
        positions_acc,
    )


def _parse_position(filename: str) -> ArrivalPosition:
    arrival_time, sequence_number = filename.split("_")
    return datetime.fromisoformat(arrival_time), int(sequence_number)
