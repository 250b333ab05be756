"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfline.session import scratch_dir


def written(frame: DataFrame, label: str) -> DataFrame:
    """The same rows, written once and read back.

    This cuts the lineage, and the planner then knows the table's real size:
    it broadcasts a small one instead of shuffling the texts joined with it,
    and shuffles both sides otherwise.
    """
    path = f"{scratch_dir(frame.sparkSession, label)}/table"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def without_ids(frame: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose id is not among ``ids``, a one-column table; rows without id stay."""
    listed = written(ids.toDF("_listed").distinct().orderBy("_listed"), "ids")
    return frame.join(listed, frame[key] == listed["_listed"], "left_anti")
