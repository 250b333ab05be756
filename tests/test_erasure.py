import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from shelfline.config import SHOPPERS
from shelfline.plans import erasure
from shelfline.session import scratch_dir
from shelfline.sources import lake, rewrite
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_without_inactive_names(spark, folder):
    tables = data_dir(folder)
    assert_matches_sql(erasure.erase_inactive_shoppers_job(spark, tables), tables, erasure.ERASE_INACTIVE_SHOPPERS_SQL)


# Made-up accounts for the test.
ROWS = [(1, "Guest\nAccount", 1), (2, "Gone, \"Ann\"", 2), (2, "Gone, \"Ann\"", 2), (3, "", 3), (None, "Nobody", None), (None, None, None), (4, None, 4)]


def contents(root):
    files = [f for f in glob.glob(f"{root}/**/*", recursive=True) if os.path.isfile(f)]
    return {f: (gzip.open if f.endswith(".gz") else open)(f, "rb").read() for f in files}


def test_one_task_writes_a_large_file_again(spark):
    # As with large tables, the join is planned as a shuffle and turns out small enough to broadcast.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "1m",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    path = f"{scratch_dir(spark, 'accounts')}/table"
    rows = spark.range(20_000).selectExpr("id AS client_id", "concat('made up ', id) AS client_name", "id % 7 AS area_id")
    lake.write_csv(rows.coalesce(1), path)
    active = spark.range(10_000).selectExpr("id AS client_id", "true AS _active")
    mark = lambda found: found.join(active, "client_id", "left").withColumn("_marked", F.col("_active").isNull())
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert rewrite.rewrite_files(spark, path, SHOPPERS.schema, "csv", mark, {"client_name": F.lit(None).cast("string")}) == 1
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert lake.scan_csv(spark, path, SHOPPERS.schema).where("client_name IS NOT NULL").count() == 10_000


def test_compressed_and_plain_files_of_one_date_are_both_rewritten(spark):
    path = f"{scratch_dir(spark, 'accounts')}/table"
    rows = spark.createDataFrame(ROWS, SHOPPERS.schema).coalesce(1)
    lake.write_csv(rows, path)
    rows.write.mode("append").options(**lake.CSV_OPTIONS).csv(path)
    mark = lambda found: found.withColumn("_marked", F.col("client_name").isNotNull())
    assert rewrite.rewrite_files(spark, path, SHOPPERS.schema, "csv", mark, {"client_name": F.lit(None).cast("string")}) == 2
    got = lake.scan_csv(spark, path, SHOPPERS.schema)
    assert got.count() == 2 * len(ROWS) and got.where("client_name IS NOT NULL").count() == 0
