"""Load-cycle analytics for generating-unit load readings, built on Spark DataFrames.

A *series* is one run of one unit: the readings sharing ``(Unit, RunNumber)``,
ordered by time. For every series the library computes running and rolling
load statistics and z-scores, labels each reading rising, falling or steady,
finds peaks and troughs, grades each drop after a peak as a full or partial
load cycle, and summarises the grades per run, unit, plant or day.

Everything is expressed with DataFrame window, aggregate and join operators so
that Catalyst plans it and the work spreads over a cluster. Very long series
are split into bounded chunks (see :mod:`loadwave.operators.chunks`), so a
single hot run never lands in one task.
"""

from loadwave.functions.params import CycleParams, SeriesSpec, Chunking
from loadwave.operators.detect import annotate_cycles, cycle_events
from loadwave.operators.summary import cycle_summary, observed_cycle_summary

__all__ = [
    "CycleParams",
    "SeriesSpec",
    "Chunking",
    "annotate_cycles",
    "cycle_events",
    "cycle_summary",
    "observed_cycle_summary",
]
