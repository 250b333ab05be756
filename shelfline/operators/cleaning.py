"""Cleaning rules that turn a raw snapshot into a silver table.

The rules run in a fixed order and each is a plain DataFrame transform:

1. ``dedup_rows``      keep one copy of rows equal in every column,
2. ``drop_empty_rows`` drop rows missing every column,
3. ``require_columns`` drop rows missing a required column the table has.

"Missing" means null, or NaN in a floating column.  Empty strings and the
text ``\\N`` are values.  Equality treats two nulls, two NaNs, and 0.0 and
-0.0 as equal, with no trimming or case folding.  The rules commute with each
other and are idempotent; the filters are placed below the de-duplication so
Catalyst pushes them into the scan and the shuffle only carries survivors.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shelfline.config import REQUIRED_IF_PRESENT

COPIES_PER_CHUNK = 100_000


def _present(df: DataFrame, name: str) -> Column:
    """True when column ``name`` holds a value: not null and, for floats, not NaN."""
    col = df[name]
    cond = col.isNotNull()
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        cond = cond & ~F.isnan(col)
    return cond


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each row equal in every column (nulls equal).

    Planned as a partial aggregate before the shuffle and a final one after,
    so even a group of copies holding a large share of the table collapses
    map-side instead of landing on one task.
    """
    return df.dropDuplicates()


def is_empty_row(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """True for rows in which every column (or every listed column) is missing."""
    cols = df.columns if columns is None else list(columns)
    return ~reduce(lambda a, b: a | b, [_present(df, c) for c in cols])


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is missing; everything else stays."""
    return df.where(~is_empty_row(df))


def applicable_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Listed names that are exactly (case-sensitively) columns of ``df``."""
    have = set(df.columns)
    return [n for n in dict.fromkeys(names) if n in have]


def missing_required(df: DataFrame, names: Iterable[str]) -> Column | None:
    """True for rows missing one of the applicable required columns."""
    cols = applicable_columns(df, names)
    if not cols:
        return None
    return ~reduce(lambda a, b: a & b, [_present(df, c) for c in cols])


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop rows missing any listed column; names the table lacks are ignored."""
    cond = missing_required(df, names)
    return df if cond is None else df.where(~cond)


def require_department(df: DataFrame) -> DataFrame:
    return require_columns(df, ["department"])


def require_area(df: DataFrame) -> DataFrame:
    return require_columns(df, ["area"])


def require_product_name(df: DataFrame) -> DataFrame:
    return require_columns(df, ["product_name"])


def require_aisle_id(df: DataFrame) -> DataFrame:
    return require_columns(df, ["aisle_id"])


def clean_table(df: DataFrame, required: Iterable[str] = REQUIRED_IF_PRESENT) -> DataFrame:
    """The full silver cleaning: repeats, then empty rows, then required columns."""
    return df.transform(dedup_rows).transform(drop_empty_rows).transform(
        lambda d: require_columns(d, required))


def silver_filter(df: DataFrame, required: Iterable[str] = REQUIRED_IF_PRESENT) -> DataFrame:
    """The row filters of the cleaning without de-duplication.

    For consumers that aggregate per key with an idempotent function (least
    value, any value), repeated rows make no difference, so the shuffle of
    ``dedup_rows`` can be skipped.
    """
    return require_columns(drop_empty_rows(df), required)


def silver_lines(purchases: DataFrame) -> DataFrame:
    """Cleaned order lines: distinct rows without the all-null row (no column is required)."""
    return clean_table(purchases, ())


def classify_rejections(df: DataFrame, required: Iterable[str] = REQUIRED_IF_PRESENT,
                        reason: str = "reason") -> DataFrame:
    """Tag every input row occurrence with the first cleaning rule that rejects it.

    ``repeat`` marks each extra copy of a row, ``empty`` the remaining
    all-null row, ``missing_<column>`` a remaining row without a required
    column (checked in the listed order); kept rows get a null reason.

    Copies are counted, and each distinct row returns once with its verdict and
    once for every further copy as a repeat.  Equal rows cannot be told apart,
    so it does not matter which of them is the repeat.  The repeats of a row
    are made in chunks of ``COPIES_PER_CHUNK`` that are spread over the tasks,
    so no task writes all copies of a very frequent row.
    """
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    reasons = [(is_empty_row(groups, cols), F.lit("empty"))]
    for name in applicable_columns(df, required):
        reasons.append((~_present(groups, name), F.lit(f"missing_{name}")))
    verdict = reduce(lambda acc, rc: acc.when(rc[0], rc[1]), reasons[1:], F.when(*reasons[0]))
    more = F.col("_copies") - 1
    chunks = groups.where(more > 0).select(
        *cols, more.alias("_more"), F.explode(F.sequence(F.lit(0), F.floor((more - 1) / COPIES_PER_CHUNK))).alias("_chunk"))
    size = F.least(F.lit(COPIES_PER_CHUNK), F.col("_more") - F.col("_chunk") * COPIES_PER_CHUNK)
    repeats = chunks.repartition(*cols, "_chunk").select(
        *cols, F.lit("repeat").alias(reason), F.explode(F.sequence(F.lit(1), size)).alias("_copy")).drop("_copy")
    return groups.select(*cols, verdict.alias(reason)).unionByName(repeats)


def cleaning_counts(df: DataFrame, required: Iterable[str] = REQUIRED_IF_PRESENT) -> DataFrame:
    """One row of counts: rows in, rows removed by each rule, rows out.

    Computed from per-distinct-row copy counts in one aggregation pass.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    empty = is_empty_row(counted, cols)
    missing = missing_required(counted, required)
    missing = F.lit(False) if missing is None else missing
    return counted.agg(
        F.sum("_copies").alias("rows_in"),
        F.sum(F.col("_copies") - 1).alias("repeats_removed"),
        F.count_if(empty).alias("empty_removed"),
        F.count_if(~empty & missing).alias("missing_required_removed"),
        F.count_if(~empty & ~missing).alias("rows_out"),
    ).select([F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("rows_in", "repeats_removed", "empty_removed",
                        "missing_required_removed", "rows_out")])
