"""Running a stage over many tables or dates.

Stages are independent per table, so they run as concurrent Spark jobs
from a small thread pool: small tables no longer wait for the big one and
the cluster stays busy.  Every item is attempted; failures are collected and
raised together afterwards.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import Column, Observation
from pyspark.sql import functions as F

log = logging.getLogger("shelfline")

T = TypeVar("T")
R = TypeVar("R")


class StageError(RuntimeError):
    """Raised after a stage has attempted every item and some failed."""

    def __init__(self, stage: str, failures: dict[str, BaseException], results: dict):
        self.stage = stage
        self.failures = failures
        self.results = results
        names = ", ".join(f"{k}: {type(v).__name__}: {v}" for k, v in failures.items())
        super().__init__(f"{stage} failed for {len(failures)} item(s): {names}")


def run_all(stage: str, items: Iterable[T], work: Callable[[T], R],
            name: Callable[[T], str] = str, parallelism: int = 4) -> dict[str, R]:
    """Apply ``work`` to every item, concurrently; raise ``StageError`` at the end if any failed."""
    items = list(items)
    results: dict[str, R] = {}
    failures: dict[str, BaseException] = {}

    def attempt(item):
        try:
            return name(item), work(item), None
        except Exception as exc:
            log.warning("%s: %s failed: %s", stage, name(item), type(exc).__name__)
            return name(item), None, exc

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(items) or 1))) as pool:
        for key, value, exc in pool.map(attempt, items):
            if exc is None:
                results[key] = value
            else:
                failures[key] = exc
    if failures:
        raise StageError(stage, failures, results)
    return results


class RowCounter:
    """A row count, and sums if asked for, observed during the action that writes a DataFrame.

    They ride along with the write instead of costing a second pass.
    When the optimizer proves the input empty it removes the observation
    with the scan; they are then taken from the (empty) plan directly.
    """

    def __init__(self, df, label: str, *sums: Column):
        self._source = df
        self._measures = [F.count(F.lit(1)).alias("rows"), *sums]
        self._obs = Observation(f"{label}_{uuid.uuid4().hex[:8]}")
        self.df = df.observe(self._obs, *self._measures)

    @property
    def measured(self) -> dict:
        try:
            found = dict(self._obs.get)
            found["rows"] = int(found["rows"])
            return found
        except Exception:
            return self.read()

    def read(self) -> dict:
        """The same figures from a pass of their own over the rows as they are now."""
        return self._source.agg(*self._measures).first().asDict()

    @property
    def rows(self) -> int:
        return self.measured["rows"]


def counted(df, label: str):
    """Attach a row counter to ``df``; the count is filled in by the next action on it."""
    counter = RowCounter(df, label)
    return counter.df, counter


def observed_rows(counter: RowCounter) -> int:
    return counter.rows
