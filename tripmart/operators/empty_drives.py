"""Vehicles that must drive empty: pickups of a zone that no vehicle just freed there can serve."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.sizing import bounded_broadcast
from tripmart.operators.star import MAX_BROADCAST_ZONES

#: How long a vehicle waits where it was freed, in microseconds.
WAIT = 15 * 60 * 1_000_000


def _serve(wait: int):
    """Per location its pickups, dropoffs and served pickups, from rows ordered by location and time.

    Every vehicle waits equally long, so giving each pickup the vehicle that has waited longest
    serves as many as can be served. Only the vehicles waiting now are held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["location_id", "pickups", "dropoffs", "served_on_spot"]
        location, totals, waiting = None, [0, 0, 0], deque()
        for batch in batches:
            done = []
            for here, at, begun, ended in zip(batch[0].to_pylist(), batch[1].cast(pa.int64()).to_pylist(), batch[2].to_pylist(), batch[3].to_pylist(), strict=True):
                if here != location:
                    if location is not None:
                        done.append((location, *totals))
                    location, totals, waiting = here, [0, 0, 0], deque()
                totals[0] += begun
                totals[1] += ended
                if ended:
                    waiting.append([at, ended])
                while waiting and waiting[0][0] < at - wait:
                    waiting.popleft()
                while begun and waiting:
                    served = min(begun, waiting[0][1])
                    totals[2] += served
                    begun -= served
                    waiting[0][1] -= served
                    if not waiting[0][1]:
                        waiting.popleft()
            if done:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*done), strict=True)), schema=_TOTALS)
        if location is not None:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip((location, *totals)), strict=True)), schema=_TOTALS)

    return run


_TOTALS = pa.schema([("location_id", pa.int32()), ("pickups", pa.int64()), ("dropoffs", pa.int64()), ("served_on_spot", pa.int64())])


def empty_drives(valid: DataFrame, lookup: DataFrame, wait: int = WAIT) -> DataFrame:
    """Per location id, how many pickups vehicles freed there could serve, and the empty drives left.

    A dropoff frees a vehicle, which can serve one pickup at the same location from that moment to
    ``wait`` microseconds later. Trips are counted per location and moment before the shuffle, so
    the busiest zone sends at most one row for each second of the period, read in order.
    """
    event = lambda place, at, begun: F.struct(F.col(place).alias("location_id"), F.col(at).alias("at"), F.lit(begun).alias("begun"), F.lit(1 - begun).alias("ended"))
    events = valid.select(F.inline(F.array(event("PULocationID", "tpep_pickup_datetime", 1), event("DOLocationID", "tpep_dropoff_datetime", 0))))
    moments = events.groupBy("location_id", "at").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    ordered = moments.repartition("location_id").sortWithinPartitions("location_id", "at")
    served = ordered.mapInArrow(_serve(wait), "location_id int, pickups long, dropoffs long, served_on_spot long")
    names = bounded_broadcast(lookup.select(F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone_name")), MAX_BROADCAST_ZONES)
    return served.join(names, "location_id", "left").select(
        "location_id", "zone_name", "pickups", "dropoffs", "served_on_spot",
        (F.col("pickups") - F.col("served_on_spot")).alias("empty_arrivals"), (F.col("dropoffs") - F.col("served_on_spot")).alias("empty_departures"),
    )
