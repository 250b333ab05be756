"""The dated lake: bronze snapshots per load date, silver tables, warehouse.

Layout under a lake root::

    <root>/bronze/<table>/load_date=<YYYY-MM-DD>/   raw CSV or JSON lines
    <root>/bronze/<table>/_shared/<name>/           raw CSV that several load dates have in common
    <root>/silver/<table>/                          cleaned Parquet, last run only
    <root>/warehouse/<table>/                       published copy (catalog table)

Bronze CSV uses one dialect on both sides so that a landed snapshot reads
back exactly: quotes are doubled, blanks are never trimmed, newlines stay
inside quoted values, timestamps keep microseconds, a null is an unquoted
empty field and the empty string is ``""``.  The literal two characters
``\\N`` are ordinary text.

A date that shares its snapshot holds, as Parquet, only the name of the shared
folder.  ``snapshot_path`` finds the files of any date.  Shared files are never
replaced by landing, so a date can be landed again without touching the others.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Options shared by the bronze CSV writer and reader.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
# Reading: an unquoted empty field maps to this marker and then to null, while
# a quoted empty field stays the empty string.
_CSV_NULL_MARKER = "\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST",
                    "nullValue": _CSV_NULL_MARKER, "emptyValue": ""}

# Cleaned rows are spread by hash, which leaves column values in no order; zstd packs them better than the default.
PARQUET_OPTIONS = {"compression": "zstd"}

# Compressed and multi-line CSV files cannot be split, so cap each file's rows to
# keep the read parallel.
MAX_RECORDS_PER_FILE = 1_000_000


def format_load_date(value) -> str:
    """Render a date, datetime or ``YYYY-MM-DD`` string as a partition key."""
    if isinstance(value, dt.datetime):
        return value.date().isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return dt.date.fromisoformat(str(value)[:10]).isoformat()


def bronze_path(root: str, table: str, load_date=None) -> str:
    base = f"{root.rstrip('/')}/bronze/{table}"
    return base if load_date is None else f"{base}/load_date={format_load_date(load_date)}"


def silver_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/silver/{table}"


def warehouse_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/warehouse/{table}"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV in the bronze dialect, compressed: every load date keeps a whole snapshot."""
    (df.write.mode(mode).options(**CSV_OPTIONS).option("compression", "gzip")
       .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).csv(path))


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read headed bronze CSV; with no schema, types are inferred as the raw layer allows."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None and not any(isinstance(f.dataType, StringType) for f in schema.fields):
        # Without text columns no value can hold a line break, so uncompressed files split.
        reader = reader.option("multiLine", "false")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as UTF-8 JSON lines, keeping null fields."""
    (df.write.mode(mode).option("ignoreNullFields", "false").option("encoding", "UTF-8")
       .option("timestampFormat", CSV_OPTIONS["timestampFormat"]).json(path))


def scan_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read JSON lines; the inferred schema is the union of the records' fields."""
    reader = spark.read.option("timestampFormat", CSV_OPTIONS["timestampFormat"])
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def replace_load_date(df: DataFrame, root: str, table: str, load_date, fmt: str = "csv") -> str:
    """Land ``df`` as the snapshot of one load date, replacing only that date.

    The overwrite targets the date's own directory, so other dates are never
    touched and an empty snapshot still replaces a fuller earlier one.
    """
    path = bronze_path(root, table, load_date)
    if fmt == "csv":
        write_csv(df, path, mode="overwrite")
    elif fmt == "json":
        write_json(df, path, mode="overwrite")
    else:
        raise ValueError(f"unknown bronze format {fmt!r}")
    return path


def shared_path(root: str, table: str, name: str = "") -> str:
    return f"{bronze_path(root, table)}/_shared/{name}".rstrip("/")


def write_shared(df: DataFrame, root: str, table: str) -> str:
    """Write a snapshot that load dates can share; return its name."""
    name = uuid.uuid4().hex
    write_csv(df, shared_path(root, table, name))
    return name


def land_shared(spark: SparkSession, root: str, table: str, load_date, name: str) -> None:
    """Land a shared snapshot under one load date, replacing only that date."""
    (spark.range(1, numPartitions=1).select(F.lit(name).alias("snapshot"))
          .write.mode("overwrite").parquet(bronze_path(root, table, load_date)))


def snapshot_path(spark: SparkSession, root: str, table: str, load_date) -> str:
    """The folder with the files of one landed date: its own, or the one it shares."""
    path = bronze_path(root, table, load_date)
    if any(n.endswith(".parquet") for n in file_names(spark, path)):
        return shared_path(root, table, spark.read.schema("snapshot string").parquet(path).first()[0])
    return path


def snapshot_folders(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """Every folder with landed files of a table: by load date, and by name where dates share it or did."""
    own = {d: bronze_path(root, table, d) for d in landed_dates(spark, root, table)}
    return ({d: path for d, path in own.items() if snapshot_path(spark, root, table, d) == path}
            | {n: shared_path(root, table, n) for n in file_names(spark, shared_path(root, table))})


def scan_load_date(spark: SparkSession, root: str, table: str, load_date,
                   schema: StructType | None = None, fmt: str = "csv") -> DataFrame:
    """Read one landed date of one bronze table; a missing date is an error.

    The date's own directory is read, so no ``load_date`` column is added and
    other dates are never listed.
    """
    path = bronze_path(root, table, load_date)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no bronze snapshot of {table} for {format_load_date(load_date)}: {path}")
    path = snapshot_path(spark, root, table, load_date)
    if fmt == "csv":
        return scan_csv(spark, path, schema)
    if fmt == "json":
        return scan_json(spark, path, schema)
    raise ValueError(f"unknown bronze format {fmt!r}")


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace a whole silver table, schema included."""
    df.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create an empty directory: the landing of a date that has no records."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically: to a hidden name first, then renamed."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), "_tmp." + target.getName())
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not commit {path}")


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a finished folder, so that readers see all of it or nothing."""
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(path)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(source, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not move {path} to {target}")


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, without hidden ones; none if the folder does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [n for n in names if not n.startswith(("_", "."))]


def landed_dates(spark: SparkSession, root: str, table: str) -> list[str]:
    """The load dates present under a bronze table, oldest first."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(bronze_path(root, table))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(n.split("=", 1)[1] for n in names if n.startswith("load_date="))


def read_all_dates(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """Every landed date of a bronze CSV table, with its ``load_date`` column."""
    base, folders = bronze_path(root, table), {}
    for date in landed_dates(spark, root, table):
        folders.setdefault(snapshot_path(spark, root, table, date), []).append(date)
    own = [path for path, dates in folders.items() if path == bronze_path(root, table, dates[0])]
    reader = lambda s: spark.read.options(**CSV_READ_OPTIONS).schema(s)
    full = StructType(schema.fields + [StructType.fromDDL("load_date date").fields[0]])
    if len(own) == len(folders):
        return reader(full).csv(base)
    parts = [reader(full).option("basePath", base).csv(own)] if own else []
    for path in folders.keys() - set(own):
        dates = F.array(*[F.lit(dt.date.fromisoformat(d)) for d in folders[path]])
        parts.append(reader(schema).csv(path).select("*", F.explode(dates).alias("load_date")))
    return reduce(DataFrame.unionByName, parts)
