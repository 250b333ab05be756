from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfline.plans import deltas
from shelfline.session import scratch_dir
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_match_sql(spark, folder):
    tables = data_dir(folder)
    assert_matches_sql(deltas.snapshot_deltas_job(spark, tables), tables, deltas.SNAPSHOT_DELTAS_SQL)


def test_every_date_is_rebuilt_exactly_from_fewer_rows(spark, odd):
    snapshots = spark.read.parquet(f"{odd}/product_snapshots.parquet")
    landed = {}
    for r in snapshots.collect():
        landed.setdefault(r.load_date, Counter())[tuple(r)[1:]] += 1
    dates, path = sorted(landed), scratch_dir(spark, "deltas")
    deltas.store_history(snapshots.where(F.col("load_date") < dates[-2]), path, full_every=5)
    for date in dates[-2:]:
        deltas.add_date(spark, snapshots.where(F.col("load_date") == date).drop("load_date"), path, date, full_every=5)
    assert len(deltas.stored_dates(spark, path, "full")) == -(-len(dates) // 5)
    for date in (dates[0], dates[4], dates[6], dates[-2], dates[-1]):
        assert Counter(map(tuple, deltas.rebuild(spark, path, date).collect())) == landed[date]
    assert spark.read.parquet(f"{path}/changes").count() < snapshots.count() / 2
