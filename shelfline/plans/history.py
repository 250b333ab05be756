"""History over the dated raw layer: attribute versions and schema drift.

Both read every landed date of a bronze table.  Version history is
computed with keyed aggregations and a window per version; schema drift
compares the schemas inferred for successive dates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from shelfline.config import spec
from shelfline.sources import lake


def version_history(snapshots: DataFrame, key: str, date_col: str = "load_date") -> DataFrame:
    """Validity ranges of each distinct row per ``key`` across dated snapshots.

    A version is one distinct set of attribute values of a key; it is valid
    from the first snapshot date of a run of consecutive snapshots holding
    it to the first later snapshot date without it (null while current).
    Several versions of one key may be valid at once when a snapshot holds
    conflicting rows.  Windows hold one row per (version, snapshot date).
    """
    attrs = [c for c in snapshots.columns if c not in (key, date_col)]
    dates = snapshots.select(date_col).distinct()
    seq = Window.orderBy(date_col)
    # Snapshot dates are few (one per day), so numbering them is a small job
    # and the numbered dates are broadcast once their count is checked.
    numbered = dates.withColumn("_n", F.row_number().over(seq)).withColumn(
        "_next", F.lead(date_col).over(seq))
    rows = (snapshots.where(F.col(key).isNotNull())
                     .select(key, F.to_json(F.struct(*attrs), {"ignoreNullFields": "false"}).alias("attributes"),
                             date_col).distinct()
                     .join(numbered, date_col))
    run = Window.partitionBy(key, "attributes").orderBy("_n")
    runs = rows.withColumn("_run", F.col("_n") - F.row_number().over(run))
    last_n = numbered.select(F.max("_n")).scalar()
    out = (runs.groupBy(key, "attributes", "_run")
               .agg(F.min(date_col).alias("valid_from"), F.max("_n").alias("_last_n"),
                    F.max_by("_next", "_n").alias("valid_to")))
    return out.select(F.col(key).alias("id"), "attributes", "valid_from",
                      F.when(F.col("_last_n") == last_n, F.lit(None)).otherwise(F.col("valid_to"))
                       .cast("date").alias("valid_to"),
                      (F.col("_last_n") == last_n).alias("is_current"))


def _type_rows(schema) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def schema_drift(spark: SparkSession, lake_root: str, tables: Iterable[str],
                 sampling_ratio: float = 1.0) -> DataFrame:
    """Column and type changes between schemas inferred for successive landed dates.

    Each date's schema is inferred by Spark from that date's files alone, as
    a reader without a declared schema would see them.  One row per change:
    ``added``, ``removed`` or ``type_changed``.  Dates that landed no rows
    have no inferable schema and are skipped.
    """
    rows = []
    for table in tables:
        fmt = spec(table).bronze_format
        previous = None
        for date in lake.landed_dates(spark, lake_root, table):
            path = lake.snapshot_path(spark, lake_root, table, date)
            try:
                if fmt == "csv":
                    df = (spark.read.options(**lake.CSV_READ_OPTIONS).option("inferSchema", "true")
                          .option("samplingRatio", sampling_ratio).csv(path))
                else:
                    df = spark.read.option("samplingRatio", sampling_ratio).json(path)
            except AnalysisException as err:
                if "UNABLE_TO_INFER_SCHEMA" not in str(err):
                    raise
                continue  # an empty date has no schema to compare
            current = _type_rows(df.schema)
            if previous is not None:
                prev_date, prev = previous
                for col in sorted(set(prev) | set(current)):
                    old, new = prev.get(col), current.get(col)
                    if old == new:
                        continue
                    change = "added" if old is None else "removed" if new is None else "type_changed"
                    rows.append((table, date, prev_date, col, change, old, new))
            previous = (date, current)
    schema = ("table_name string, load_date string, previous_date string, column_name string, "
              "change string, old_type string, new_type string")
    return (spark.createDataFrame(rows, schema)
                 .withColumn("load_date", F.to_date("load_date"))
                 .withColumn("previous_date", F.to_date("previous_date")))
