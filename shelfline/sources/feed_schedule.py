"""A stream of feed polls that fall due: which request dates to ask for, interval by interval.

The offset is the number of the next interval since 1970.  What is due between
two offsets follows from the offsets and the options alone, so a restarted
stream gets the same rows again and none is left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "interval_start timestamp, interval_end timestamp, request_date date"
EPOCH = dt.datetime(1970, 1, 1)


class _Interval(InputPartition):
    def __init__(self, number: int):
        super().__init__(number)
        self.number = number


class ScheduleReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.length = dt.timedelta(minutes=float(options.get("minutes", 15)))
        self.days = int(options.get("days", 2))
        self.since = dt.datetime.fromisoformat(options["since"]) if "since" in options else self._now()

    @staticmethod
    def _now() -> dt.datetime:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def initialOffset(self) -> dict:
        return {"interval": (self.since - EPOCH) // self.length}

    def latestOffset(self) -> dict:
        """The interval that has begun; all before it have ended and are due."""
        return {"interval": max((self._now() - EPOCH) // self.length, self.initialOffset()["interval"])}

    def partitions(self, start: dict, end: dict) -> list[_Interval]:
        return [_Interval(n) for n in range(start["interval"], end["interval"])]

    def read(self, partition: _Interval):
        start = EPOCH + partition.number * self.length
        for back in range(self.days):
            yield start, start + self.length, start.date() - dt.timedelta(days=back)


class FeedSchedule(DataSource):
    """``spark.readStream.format("feed_schedule")``; options ``minutes`` (length of an interval, 15), ``days``
    (request dates asked for in each: the current day and those before it, 2) and ``since`` (UTC, now)."""

    @classmethod
    def name(cls):
        return "feed_schedule"

    def schema(self):
        return SCHEMA

    def streamReader(self, schema):
        return ScheduleReader(self.options)


def due_polls(spark: SparkSession, **options) -> DataFrame:
    """The running schedule as a stream."""
    spark.dataSource.register(FeedSchedule)
    return spark.readStream.format("feed_schedule").options(**options).load()
