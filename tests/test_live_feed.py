"""The scheduled live feed on a replayed server."""

import datetime as dt

import pytest
from shelfline.sources.feed_schedule import ScheduleReader


def test_schedule_depends_on_offsets_only():
    reader = ScheduleReader({"since": "2024-01-01T00:20:00", "days": "1"})
    start = reader.initialOffset()
    rows = [r for p in reader.partitions(start, {"interval": start["interval"] + 2}) for r in reader.read(p)]
    assert rows == [(dt.datetime(2024, 1, 1, 0, 15), dt.datetime(2024, 1, 1, 0, 30), dt.date(2024, 1, 1)),
                    (dt.datetime(2024, 1, 1, 0, 30), dt.datetime(2024, 1, 1, 0, 45), dt.date(2024, 1, 1))]
