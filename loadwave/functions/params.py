"""Parameters of the load-cycle rules and of the series layout."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SeriesSpec:
    """Which columns make a series and how its rows are ordered.

    ``keys`` identify a series, ``time`` is the main order column and ``value``
    the load. ``order`` lists the columns that order a series, each ascending
    with NULL last; it defaults to time then value, so rows still tied are
    identical. Extra tie-break columns (such as an id) can be placed in
    ``order`` as well.
    """

    keys: tuple[str, ...] = ("Unit", "RunNumber")
    time: str = "Local_time"
    value: str = "MWSEL"
    order: tuple[str, ...] | None = None

    @property
    def order_cols(self) -> tuple[str, ...]:
        return self.order if self.order is not None else (self.time, self.value)


@dataclass(frozen=True)
class CycleParams:
    """Thresholds of the load-cycle rules.

    The standard values: a rolling frame of six rows (the row and five before
    it), rising above a rolling z-score of 0.1 and falling below -0.05, drops
    scored only after a carried peak above 20 MW, drop buckets cut at 0.75,
    0.5 and 0.1 (all strict), and one full cycle credited to every run in the
    standard summary.
    """

    window_rows: int = 6
    rise_above: float = 0.1
    fall_below: float = -0.05
    min_peak: float = 20.0
    cut_high: float = 0.75
    cut_mid: float = 0.5
    cut_low: float = 0.1
    added_full: int = 1

    def __post_init__(self) -> None:
        if self.window_rows < 1:
            raise ValueError("window_rows must be at least 1")


@dataclass(frozen=True)
class Chunking:
    """How very long series are split so that no task holds a whole hot run.

    A series with more than ``chunk_rows`` rows is cut into time chunks of about
    ``chunk_rows`` rows each. The list of such series is broadcast only when it
    has at most ``broadcast_limit`` entries (it can never exceed
    total rows / ``chunk_rows``); beyond that it is joined by a shuffle.
    ``enabled=False`` processes every series whole, in one task each.
    """

    chunk_rows: int = 1_000_000
    broadcast_limit: int = 200_000
    enabled: bool = True

    def __post_init__(self) -> None:
        if self.chunk_rows < 1:
            raise ValueError("chunk_rows must be at least 1")


STANDARD = CycleParams()
READINGS = SeriesSpec()
