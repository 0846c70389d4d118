"""An arrival-time watermark for jobs that need to know when their input is complete.

Spark's watermark follows the maximum timestamp across partitions, so one fast partition or one
skewed clock can advance it and cause late data to be dropped. This watermark follows the slowest
partition instead, and the jobs persist any messages that still fall behind it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from wardflow.functions.clock import (
    to_epoch_micros,
    from_epoch_micros,
    duration_to_micros,
)
from wardflow.streaming.consumer import Consumer

# A partition that has been idle for this long no longer holds back the watermark.
IDLE_AFTER = timedelta(minutes=10)

# No time zone is further ahead of UTC, so arrival times beyond this offset are invalid.
MAX_CLOCK_SKEW = timedelta(hours=14)

_MIN_EPOCH_MICROS = duration_to_micros(datetime.min - datetime(1970, 1, 1))


@dataclass(frozen=True)
class ArrivalClock:
    """A watermark, in epoch `micros`, before which all arrivals are assumed to have been read.

    `partitions` maps each active partition to its latest arrival time and its last-seen time.
    """

    micros: int = _MIN_EPOCH_MICROS
    partitions: dict[str, tuple[int, int]] = field(default_factory=dict)

    def time(self) -> Column:
        """Return the watermark as a timestamp without time zone."""
        return from_epoch_micros(lit(self.micros).cast("long"))

    def after(self, batch: DataFrame, consumer: Consumer) -> ArrivalClock:
        """Return the updated watermark after reading `batch`. The watermark never decreases."""
        arrival = to_epoch_micros("broker_time")
        if consumer.in_order:
            latest = greatest(F.max(arrival), lit(self.micros))
            return ArrivalClock(batch.agg(latest).first()[0])

        now = time.time_ns() // 1_000
        active_partitions = {
            partition: (latest, last_seen)
            for partition, (latest, last_seen) in self.partitions.items()
            if now - last_seen < duration_to_micros(IDLE_AFTER)
        }
        valid = batch.filter(arrival <= now + duration_to_micros(MAX_CLOCK_SKEW))
        for partition, latest in (
            valid.groupBy("topic_partition").agg(F.max(arrival)).collect()
        ):
            active_partitions[str(partition)] = (latest, now)
        min_progress = min(
            (latest for latest, _ in active_partitions.values()), default=self.micros
        )
        return ArrivalClock(
            max(self.micros, min_progress - duration_to_micros(consumer.lag)),
            active_partitions,
        )
