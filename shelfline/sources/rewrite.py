"""Change rows of stored files in place, one file at a time.

Every file that holds a row to change is written again beside the table and
then put in the place of the old one by a single rename.  The table is whole at
any moment: each of its rows is in exactly one file, either as it was or as it
is now.  A run that was stopped is finished by running it again, and files
without a row to change are left alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.sources import lake

FORMATS: dict[str, tuple[dict, dict]] = {"csv": (lake.CSV_READ_OPTIONS, lake.CSV_OPTIONS), "parquet": ({}, lake.PARQUET_OPTIONS)}


def replace_file(spark: SparkSession, new: str, old: str) -> None:
    """Put ``new`` in the place of ``old`` in one step."""
    jvm = spark.sparkContext._jvm
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = overwrite
    path = jvm.org.apache.hadoop.fs.Path
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(path(old).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(path(new), path(old), options)


def rewrite_files(spark: SparkSession, path: str, schema: StructType, fmt: str,
                  mark: Callable[[DataFrame], DataFrame], changes: dict[str, Column]) -> int:
    """Apply ``changes`` to the marked rows of the files in a folder; returns the number of files replaced.

    ``mark`` adds a boolean column ``_marked`` to the rows and keeps all others.
    Files hold at most what one task wrote, so one task writes each again.
    """
    reading, writing = FORMATS[fmt]
    rows = spark.read.format(fmt).schema(schema).options(**reading).load(path)
    rows = mark(rows.select("*", F.col("_metadata.file_name").alias("file")))
    touched = rows.where("_marked").select("file").distinct()
    # File names are few.  A join that shuffles by file would replace the repartitioning below, and adaptive execution
    # may then read that shuffle so that several tasks hold rows of one file.
    changed = rows.join(F.broadcast(touched), "file", "left_semi").withColumns(
        {c: F.when(F.col("_marked"), new).otherwise(F.col(c)) for c, new in changes.items()})
    # A hidden folder of the table itself: a rename cannot leave a file system.
    staged = f"{path.rstrip('/')}/_rewrite-{uuid.uuid4().hex[:12]}"
    try:
        # A file keeps its name, which tells readers whether it is compressed.
        for packed in sorted({name.endswith(".gz") for name in lake.file_names(spark, path)}):
            (changed.where(F.endswith("file", F.lit(".gz")) == packed).select(*schema.names, "file").repartition("file")
                    .write.format(fmt).options(**writing, **({"compression": "gzip"} if packed else {}))
                    .mode("append").partitionBy("file").save(staged))
        names = [n.removeprefix("file=") for n in lake.file_names(spark, staged)]
        for name in names:
            (part,) = lake.file_names(spark, f"{staged}/file={name}")
            replace_file(spark, f"{staged}/file={name}/{part}", f"{path.rstrip('/')}/{name}")
    finally:
        file_system(spark, staged).delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged), True)
    spark.catalog.refreshByPath(path)
    return len(names)


def file_system(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
