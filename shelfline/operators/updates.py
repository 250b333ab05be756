"""Tables that many runs keep current by key, in plain Parquet folders.

Every run adds one folder with the rows it found new or changed.  The current
table has, for each key, the one row that counts; finding it is an ordinary
aggregation.  A run appears in one step, and a run that is repeated changes
nothing.  To start afresh with short reads, write the current table as the
first run of a new folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.sources import lake


def add_run(rows: DataFrame, target: str, run: int | str) -> None:
    """Add the rows of a run, a number or a date, unless it was added before."""
    spark, path = rows.sparkSession, f"{target.rstrip('/')}/run={run}"
    if lake.path_exists(spark, path):
        return
    staged = f"{target.rstrip('/')}/_run-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(staged)
    lake.move(spark, staged, path)


def current_rows(spark: SparkSession, target: str, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """The row of each key that is greatest by ``order`` (nulls lowest), and of those the one of the latest run.

    Null keys are keys like any other.
    """
    rows = spark.read.parquet(target)
    rest = [c for c in rows.columns if c not in (*keys, "run")]
    best = F.max_by(F.struct(*rest), F.struct(*order, "run")).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in rows.columns if c != "run"])
