"""Filter interaction audit: what every filter removes in every order of filters.

With five filters there are 32 subsets of filters.  A document becomes a 32-bit
word whose bit s is set if it survives all filters of subset s.  The number of
survivors of every subset, for each part of the corpus and kind of document,
is a count of each bit position over those words, made by carry-save addition:
three words of equal weight become a sum word and a carry word of double weight.
Whatever any order of filters keeps, removes or repeats follows from these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import written
from shelfline.session import table_path

FILTERS = "ABCDE"
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails the filters A to D: too short, repetitive, loud, or with markup signs."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return [F.size(words) < 100,
            100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
            text.rlike(r"[#$%&*|]")]


def survival_words() -> np.ndarray:
    """The word of a document for every set of filters it fails, both as bit masks."""
    sets = np.arange(1 << len(FILTERS))
    survives = (sets[None, :] & sets[:, None]) == 0
    return (survives.astype(np.uint64) << sets.astype(np.uint64)).sum(axis=1).astype(np.uint32)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    counts, weight = np.zeros(32, dtype=np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append((a & b) | (c & (a ^ b)))
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        counts += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(axis=0, dtype=np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def count_survivors(judged: DataFrame) -> DataFrame:
    """``part, survivors, good, toxic``: for each part three lists of counts, one number for each subset.

    ``judged`` holds ``part, fails, good, toxic``, with ``fails`` as a bit mask.
    """
    table = survival_words()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch["part"].dictionary_encode()
            which, words = part.indices.to_numpy(), table[batch["fails"].to_numpy()]
            good, toxic = (batch[c].to_numpy(zero_copy_only=False) for c in ("good", "toxic"))
            order = np.argsort(which, kind="stable")
            groups = np.split(order, np.flatnonzero(np.diff(which[order])) + 1) if len(order) else []
            counts = [[positional_popcount(words[g[keep[g]]]).tolist() for g in groups]
                      for keep in (np.ones(len(which), dtype=bool), good, toxic)]
            yield pa.RecordBatch.from_arrays(
                [part.dictionary.take(pa.array([which[g[0]] for g in groups], pa.int32())),
                 *(pa.array(c, pa.list_(pa.int64())) for c in counts)], names=["part", "survivors", "good", "toxic"])

    kinds = ("survivors", "good", "toxic")
    partial = judged.select("part", "fails", "good", "toxic").mapInArrow(
        run, "part string, survivors array<long>, good array<long>, toxic array<long>")
    total = lambda kind: F.array(*[F.sum(F.get(kind, F.lit(s))) for s in range(1 << len(FILTERS))]).alias(kind)
    return partial.groupBy("part").agg(*map(total, kinds))


def order_report(part: str, survivors: list[int], good: list[int], toxic: list[int]) -> list[tuple]:
    """One row for each order of the filters and each step of it."""
    all_, rows = (1 << len(FILTERS)) - 1, []
    shapley = dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            after = before | bit
            removed = survivors[before] - survivors[after]
            shapley[name] += removed
            rows.append((part, "".join(order), step, survivors[after], removed, survivors[0] - survivors[bit] - removed,
                         survivors[all_ ^ bit] - survivors[all_], good[before] - good[after], toxic[before] - toxic[after]))
            before = after
    return [(*row, shapley[row[1][row[2] - 1]]) for row in rows]


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, good, toxic`` of every document; ``fails`` has a bit for each filter.

    Texts are compared by digest.  The smallest id of every text is found by a
    partial aggregation, and then joined on text and id together, so a text
    that a third of the corpus shares does not meet in one task.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.shiftleft(fails.cast("int"), i) for i, fails in enumerate(text_failures(F.col("text")))]
    facts = written(documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
                    .select("doc_id", "part", F.unhex(F.md5("text")).alias("digest"), sum(bits[1:], bits[0]).alias("fails")), "facts")
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL").withColumn("first", F.lit(True))
    marks = (labels.where("doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (facts.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .select("part", (F.col("fails") + F.shiftleft(copy.cast("int"), 4)).alias("fails"),
                    *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part (``lang``), order of the five filters and step: what the filter keeps and removes.

    Filters: A under 100 words, B under 80 % distinct words, C over 10 %
    capital letters, D any of ``#$%&*|``, E the same text as a smaller id.
    ``redundant`` counts documents that fail the filter but were removed before
    it, ``unique_fails`` those that fail no other one, ``shapley`` what the
    filter removes summed over all orders.

    A null text counts as an empty one and a null ``lang`` as an empty part.  A
    document without id is no copy of any other; rows that repeat the smallest
    id of a text are not copies either.  Of several labels of one id any that
    says so counts.  An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows = order_report(**part)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], schema=schema)

    whole = pa.int64()
    schema = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()),
                        *((name, whole) for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))])
    return count_survivors(judge(documents, labels)).mapInArrow(run, REPORT)


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit five common filters over all documents."""
    return audit_filters(*(spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels")))
