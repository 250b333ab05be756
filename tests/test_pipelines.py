from pathlib import Path

import pytest
from shelfline.plans.ingest import ingest_tables, read_landed
from shelfline.plans.refine import refine_tables
from shelfline.plans.runs import StageError
from shelfline.session import scratch_dir
from shelfline.sources.tables import ParquetSource


def test_missing_date_fails_after_trying_every_table(spark, odd):
    root = scratch_dir(spark, "test")
    ingest_tables(spark, ParquetSource(spark, odd), root, ["aisles"], "2024-01-01")
    with pytest.raises(StageError) as err:
        refine_tables(spark, root, ["aisles", "stores"], "2024-01-01")
    assert set(err.value.failures) == {"stores"} and "aisles" in err.value.results


class FailingSource(ParquetSource):
    """A source whose stores cannot be read after a number of reads."""

    def __init__(self, spark, root, reads):
        super().__init__(spark, root)
        self.left = reads

    def read(self, name):
        if name == "stores":
            self.left -= 1
            if self.left < 0:
                raise OSError("unreachable")
        return super().read(name)
