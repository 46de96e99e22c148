"""Rainflow counting of load ranges, for series of any length.

The loads of a series are reduced to its reversals, which are taken in one by one.
While three or more are held, the range X of the newest two is compared with the range
Y before it. If X is smaller, the next reversal is taken in. Otherwise Y is counted: as
half a cycle if it includes the oldest held reversal, which is dropped, else as a full
cycle, and both its reversals are dropped. In the end every range that is left counts
as half a cycle.

A range that lies strictly inside its predecessor and is no larger than its successor
becomes a full cycle whatever came earlier. So each task counts those of its own stretch
of readings and hands on only what is left: ranges that never shrink, followed by ranges
that always do. Equal ranges in a row, which could be many, are kept as one with a
number of round trips. What is left is thus as short as the number of different ranges,
and the leftovers of a series, put together in order, give the counts of the whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwave.sources.tables import deal


class Leftover:
    """Reversals of a stretch of one series that may still depend on what came before or comes after."""

    def __init__(self) -> None:
        self.loads: list[int] = []
        self.trips: list[dict[int, int]] = []  # per reversal: round trips from there and back, by range
        self.full: Counter[int] = Counter()

    def add(self, load: int, trips: dict[int, int] | None = None) -> None:
        """Take in the next load, or a reversal of a later leftover with its round trips."""
        loads = self.loads
        if loads and load == loads[-1]:
            pass
        elif len(loads) > 1 and (load > loads[-1]) == (loads[-1] > loads[-2]):
            loads[-1] = load
        else:
            loads.append(load)
            self.trips.append({})
        while len(loads) > 3 and abs(loads[-4] - loads[-3]) > abs(loads[-3] - loads[-2]) <= abs(loads[-2] - loads[-1]):
            self.full[abs(loads[-3] - loads[-2])] += 1
            self.full.update(self.trips[-3])
            self.full.update(self.trips[-2])
            del loads[-3:-1], self.trips[-3:-1]
        # The first reversal gets no round trips: it may turn out to be none once earlier loads are known.
        if len(loads) > 4 and loads[-4] == loads[-2] and loads[-3] == loads[-1]:
            size = abs(loads[-2] - loads[-1])  # no round trip of the last three can be larger or smaller
            times = 1 + sum(held.pop(size, 0) for held in self.trips[-3:])
            del loads[-2:], self.trips[-2:]
            self.trips[-2][size] = self.trips[-2].get(size, 0) + times
        for size, times in (trips or {}).items():
            if len(loads) > 1 and abs(loads[-2] - loads[-1]) > size:
                self.full[size] += times
            else:
                self.trips[-1][size] = self.trips[-1].get(size, 0) + times

    def extend(self, loads: np.ndarray) -> None:
        """Take in loads in series order; only those where the load turns, and the last, matter."""
        loads = loads[np.diff(loads, prepend=loads[:1] - 1) != 0]
        rising = np.diff(loads) > 0
        turns = np.ones(len(loads), dtype=bool)
        turns[1:-1] = rising[1:] != rising[:-1]
        for load in loads[turns].tolist():
            self.add(load)

    def counted(self) -> tuple[Counter[int], Counter[int]]:
        """Full and half cycles by range, if this is the whole series."""
        full, half, held = Counter(self.full), Counter(), []
        for load, trips in zip(self.loads, self.trips, strict=True):
            held.append(load)
            while len(held) > 2 and abs(held[-1] - held[-2]) >= abs(held[-2] - held[-3]):
                size = abs(held[-2] - held[-3])
                if len(held) == 3:
                    half[size] += 1
                    del held[0]
                else:
                    full[size] += 1
                    del held[-3:-1]
            for size, times in trips.items():
                if len(held) == 1 or len(held) == 2 and abs(held[0] - held[1]) <= size:
                    half[size] += 2 * times
                else:
                    full[size] += times
        half.update(abs(a - b) for a, b in zip(held, held[1:]))
        return full, half


def _series(batch: pa.RecordBatch, keys: int) -> Iterator[tuple[tuple, int, int]]:
    """Runs of rows with equal first ``keys`` columns, as the key and the rows' places."""
    new = np.zeros(len(batch), dtype=bool)
    new[:1] = True
    for k in range(keys):
        codes = batch.column(k).dictionary_encode().indices.to_numpy(zero_copy_only=False)
        new[1:] |= codes[1:] != codes[:-1]
    starts = np.flatnonzero(new).tolist()
    for lo, hi in zip(starts, [*starts[1:], len(batch)], strict=True):
        yield tuple(batch.column(k)[lo].as_py() for k in range(keys)), lo, hi


def load_ranges(readings: DataFrame, series: list[str], order: str, load: str) -> DataFrame:
    """Full and half cycles by range of each series: ``series`` columns, ``load_range``, ``n_full`` and ``n_half``.

    ``load`` is a column of whole numbers and ``order`` gives the readings' order in a
    series, without ties. Readings without a load or a series column are left out. A
    series whose load never changes has no rows.

    Tasks take equal stretches of all readings sorted by series and order, so a long
    series is spread over many of them. ``readings`` is read three times, to count them,
    to find the stretches and to take them; store it first if it is costly to compute.
    """
    whole = readings.dropna(subset=[*series, load]).select(*series, order, F.col(load).cast("long").alias("load"))
    fields = ", ".join(f"`{c}` {whole.schema[c].dataType.simpleString()}" for c in series)
    left = f"{fields}, `from` {whole.schema[order].dataType.simpleString()}, loads array<long>, trips array<map<long, long>>, full map<long, long>"
    n = len(series)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                *[pa.array([k], t) for k, t in zip(key, types)], start, pa.array([held.loads], pa.list_(pa.int64())),
                pa.array([[list(t.items()) for t in held.trips]], pa.list_(pa.map_(pa.int64(), pa.int64()))),
                pa.array([list(held.full.items())], pa.map_(pa.int64(), pa.int64()))], names=[*series, "from", "loads", "trips", "full"])

        key = None
        for batch in batches:
            types, loads = batch.schema.types, batch.column(n + 1).to_numpy()
            for found, lo, hi in _series(batch, n):
                if found != key:
                    if key is not None:
                        yield row()
                    key, held, start = found, Leftover(), batch.column(n).slice(lo, 1)
                held.extend(loads[lo:hi])
        if key is not None:
            yield row()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            full, half = held.counted()
            ranges = sorted({*full, *half})
            return pa.RecordBatch.from_arrays(
                [*[pa.array([k] * len(ranges), t) for k, t in zip(key, types)], pa.array(ranges, pa.int64()),
                 pa.array([full[r] for r in ranges], pa.int64()), pa.array([half[r] for r in ranges], pa.int64())],
                names=[*series, "load_range", "n_full", "n_half"])

        key = None
        for batch in batches:
            types = batch.schema.types
            for found, lo, hi in _series(batch, n):
                if found != key:
                    if key is not None:
                        yield rows()
                    key, held = found, Leftover()
                for k in range(lo, hi):
                    held.full.update(dict(batch.column("full")[k].as_py()))
                    for load, trips in zip(batch.column("loads")[k].as_py(), batch.column("trips")[k].as_py(), strict=True):
                        held.add(load, dict(trips))
        if key is not None:
            yield rows()

    stretches = deal(whole, whole.count(), *series, order, in_order=True).sortWithinPartitions(*series, order)
    leftovers = stretches.mapInArrow(shorten, left).repartition(*series).sortWithinPartitions(*series, "from")
    return leftovers.mapInArrow(finish, f"{fields}, load_range long, n_full long, n_half long")
