"""Benchmark decontamination by pigeonhole pieces and bit-parallel edit distance.

A benchmark item may occur in a document with up to k edits.  Cut into k + 1
pieces, at least one piece then occurs unchanged, so every occurrence is found
by looking for exact pieces.  Each hit names the place where the item would
lie; Myers' bit-parallel algorithm measures the distance there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import without_ids, written
from shelfline.session import table_path

EDITS_PER_CHARS = 20
BLOCK_CHARS = 4_000_000
FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int32()),
                   ("start", pa.int32()), ("end", pa.int32())])
FOUND_SQL = "doc_id long, item_id long, distance int, start int, end int"


def normalise(text: str | None) -> str:
    """Lower case with single spaces, the form in which texts are compared."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces of nearly equal length with their offsets."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]


def best_match(item: str, window: str) -> tuple[int, int]:
    """Least edit distance of the item to any part of the window, and where that part ends.

    Each column of the distance table is two bit vectors, its rises and
    falls, updated for one character by a few integer operations.
    """
    m = len(item)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    last, full = 1 << (m - 1), (1 << m) - 1
    up, down, score = full, 0, m
    best, end = m, 0
    for j, c in enumerate(window, 1):
        eq = places.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        rise = down | ~(diagonal | up) & full
        fall = up & diagonal
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
        rise, fall = rise << 1 & full, fall << 1 & full
        up = fall | ~((diagonal & full) | rise) & full
        down = rise & diagonal
        if score < best:
            best, end = score, j
    return best, end


class ItemMatcher:
    """Finds a block of benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]], edits_per_chars: int = EDITS_PER_CHARS):
        self.__setstate__([(number, text, len(text) // edits_per_chars) for number, text in items if text])

    def __getstate__(self):
        return self.items

    def __setstate__(self, items):
        self.items, self.automaton = items, None
        self.best_match = lru_cache(maxsize=65_536)(best_match)

    def _pieces(self):
        if self.automaton is None:
            where: dict[str, list[tuple[int, int]]] = {}
            for i, (_, text, edits) in enumerate(self.items):
                for offset, piece in pieces(text, edits):
                    where.setdefault(piece, []).append((i, offset))
            self.automaton = ahocorasick.Automaton()
            for piece, places in where.items():
                self.automaton.add_word(piece, (len(piece), places))
            self.automaton.make_automaton()
        return self.automaton

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, distance, start, end) of the closest occurrence of every item found, in normalised text."""
        text = normalise(text)
        tried, found = set(), {}
        for last, (size, places) in self._pieces().iter(text):
            for i, offset in places:
                number, item, edits = self.items[i]
                begin = last + 1 - size - offset
                # Neighbouring pieces point to the same place up to the edits between them.
                cell = (i, begin // (edits + 1))
                if cell in tried:
                    continue
                tried.add(cell)
                low = max(0, begin - 2 * edits)
                distance, end = self.best_match(item, text[low:begin + len(item) + 2 * edits + 1])
                if distance <= edits and (number not in found or distance < found[number][0]):
                    found[number] = (distance, max(0, low + end - len(item)), low + end)
        return [(number, *place) for number, place in sorted(found.items())]


def item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """Normalised items in blocks of bounded size; items without id or text are left out."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("long").alias("i"), F.col("text").alias("t")).where(
        "i IS NOT NULL AND t IS NOT NULL")
    for row in rows.toLocalIterator():
        text = normalise(row.t)
        if text:
            block.append((row.i, text))
            size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(documents: DataFrame, benchmark: DataFrame, edits_per_chars: int = EDITS_PER_CHARS,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every (document, item) pair in which the document holds the item with few edits.

    One edit is allowed for ``edits_per_chars`` characters of the item, after
    lower-casing and joining white space.  Columns: ``doc_id, item_id,
    distance, start, end``, the place in the normalised text of the closest
    occurrence.  Texts or items that are null or blank match nothing.  The
    benchmark is searched for in blocks of at most about ``block_chars``
    characters, each in one pass over the documents.  Only one block is held at
    a time, on the driver and in the tasks: its findings are written before the
    next block is read.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text IS NOT NULL")
    found = [spark.createDataFrame([], FOUND_SQL)]
    for block in item_blocks(benchmark, block_chars):
        if len(found) > 1:
            found[-1] = written(found[-1], "leaks")  # the items of the block before are no longer needed
        found.append(texts.mapInArrow(_finder(ItemMatcher(block, edits_per_chars)), FOUND_SQL))
    return reduce(DataFrame.unionByName, found)


def _finder(matcher: ItemMatcher):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d, *hit) for d, t in zip(batch[0].to_pylist(), batch[1].to_pylist()) for hit in matcher.find(t)]
            yield pa.RecordBatch.from_pylist([dict(zip(FOUND.names, r)) for r in rows], schema=FOUND)

    return run


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark item, exactly or with few edits; rows without id stay."""
    return without_ids(documents, find_leaks(documents, benchmark).where("doc_id IS NOT NULL").select("doc_id"))


def leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the benchmark items that documents contain."""
    return find_leaks(spark.read.parquet(table_path(tables_dir, "documents")),
                      spark.read.parquet(table_path(tables_dir, "benchmark")))
