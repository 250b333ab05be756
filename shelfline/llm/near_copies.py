"""Near-copy detection: a Jaccard join of word shingles over parity sketches.

A document is the set of its word shingles.  Each shingle flips one place of a
very wide bit sketch, so two sketches differ in at most as many places as the
sets differ in shingles.  Sets that reach the similarity differ in at most d
shingles, d depending on their sizes.  A sketch is therefore cut into more than
d segments: two linked sets agree in at least one.

1. Sets that are equal are reduced to one, whatever their number.
2. Within a band of sizes, sets that agree in a segment are brought together,
   and a narrow sketch drops those whose bits already differ too much.  What
   is left is joined into groups by chains, never by listing all pairs.
3. The sets of each group are compared exactly.  Groups and segments shared by
   very many sets are dealt out in tiles of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import without_ids, written
from shelfline.operators.graph import connected_components
from shelfline.session import table_path

# 64-bit words of the sketch that is built where whole sets are compared.
WIDE_SKETCH_WORDS = 128
TILE_SETS = 2048
TILE_SHINGLES = 2_000_000
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Similarity:
    """Shingle width, and the least Jaccard similarity as ``part / whole``."""

    width: int = 5
    part: int = 80
    whole: int = 100

    def linked(self, common, total):
        return self.whole * common >= self.part * total

    def sizes_fit(self, a, b):
        """Whether sets of these sizes can be linked at all."""
        return self.linked(np.minimum(a, b), np.maximum(a, b))

    def most_different(self, sizes):
        """The most shingles in which two linked sets differ, from the sum of their sizes."""
        return sizes * (self.whole - self.part) // (self.whole + self.part)

    def bands(self, size: int) -> list[tuple[int, int]]:
        """(number, upper end) of the size bands in which a set looks for partners.

        Bands grow by half.  A set also joins the next band if a set of that
        band could still be similar to it.
        """
        low, number = 1, 0
        while low + max(1, low // 2) <= size:
            low, number = low + max(1, low // 2), number + 1
        high = low + max(1, low // 2)
        found = [(number, high)]
        if self.whole * size >= self.part * high:
            found.append((number + 1, high + max(1, high // 2)))
        return found


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``width`` words; a shorter text is one run."""
    if not len(words):
        return words
    count = max(1, len(words) - width + 1)
    run = np.full(count, len(words) if len(words) < width else width, dtype=np.uint64)
    for i in range(min(width, len(words))):
        run = mix(run * np.uint64(31) + words[i:i + count])
    return np.unique(run)


def segment_keys(shingles: np.ndarray, similarity: Similarity) -> np.ndarray:
    """One key for each sketch segment a set must be looked up by, in all its size bands.

    A segment's key combines the places its shingles flip.  Nearly empty
    segments say little, and there are spare segments so that linked sets
    agree in a fuller one; only a set with more sparse segments than spare
    ones has to use them all.
    """
    keys = []
    for band, high in similarity.bands(len(shingles)):
        most = int(similarity.most_different(2 * (high - 1)))
        if not most:
            continue  # sets so small are linked only if they are equal
        spare = 1 + (most + 1) // 10
        segments = most + 1 + spare
        places = mix(shingles + np.uint64(band))
        segment = (places >> np.uint64(32)) % np.uint64(segments)
        order = np.argsort(segment, kind="stable")
        segment, places = segment[order], places[order]
        first = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        held = np.diff(np.r_[first, len(segment)])
        sparse = high // segments // 5
        flipped = np.bitwise_xor.reduceat(mix(places ^ MIX[0]), first)
        number, base = segment[first], np.uint64(band * 0x1000003 + segments)
        few = held <= sparse
        if few.sum() + segments - len(first) > spare:
            keys.append(mix(flipped + mix(number + base)))
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), number)
            keys.append(mix(mix(empty + base)))
        else:
            keys.append(mix(flipped + mix(number + base))[~few])
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def sketch_words(size: int) -> int:
    """64-bit words of a candidate's sketch: a power of two, with a bit or so for each shingle."""
    return max(4, 1 << int(0.6 * size / 64).bit_length())


def narrow_sketch(shingles: np.ndarray, words: int) -> np.ndarray:
    """Parity bits of a set: the bits of two sets differ in at most as many places as the sets."""
    bits = np.bincount((shingles % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text with A-Z in lower case; words are parted by ASCII white space."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(F.coalesce(lower, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    flat, offsets = column.values.to_numpy(zero_copy_only=False).view(np.uint64), column.offsets.to_numpy()
    return (flat[a:b] for a, b in zip(offsets, offsets[1:]))


def _describe(similarity: Similarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys, sketches = [], [], [], []
            for words in _lists(batch[2]):
                s = shingle_set(words, similarity.width)
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                keys.append(segment_keys(s, similarity) if len(s) else s)
                sketches.append(narrow_sketch(s, sketch_words(len(s))).tobytes())
            offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[1], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                names=["id", "doc_id", "size", "digest", "sketch", "keys"])

    return run


def tiles(member: Column, blocks: Column) -> Column:
    """The tiles a member of a large group belongs to, so that any two members share one.

    Members are dealt into blocks; a tile holds two blocks.
    """
    own = F.pmod(F.xxhash64(member), blocks).cast("int")
    return F.transform(F.sequence(F.lit(0), (blocks - 1).cast("int")),
                       lambda j: (F.least(own, j) * blocks + F.greatest(own, j)).cast("long"))


def by_group(frame: DataFrame, link: Callable, *columns: Column) -> DataFrame:
    """Apply ``link`` to the rows of each (group, tile) and write the (a, b) links it returns.

    ``link`` gets ``group``, ``tile`` and the given columns, which are computed
    after the rows have been brought together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(batch: pa.RecordBatch) -> pa.RecordBatch:
            group = batch[0].to_numpy(zero_copy_only=False), batch[1].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.r_[True, (group[0][1:] != group[0][:-1]) | (group[1][1:] != group[1][:-1]), True])
            pairs = [p for a, b in zip(cuts, cuts[1:]) if b - a > 1 for p in link(batch.slice(a, b - a))]
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            last = (batch[0][-1], batch[1][-1])
            if held and (held[0][0][0], held[0][1][0]) == last:
                held.append(batch)  # still one group
                continue
            whole = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0]
            same = (whole[0].to_numpy(zero_copy_only=False) == last[0].as_py()) & (
                whole[1].to_numpy(zero_copy_only=False) == last[1].as_py())
            cut = int(np.argmax(same))
            yield links(whole.slice(0, cut))
            held = [whole.slice(cut)]
        if held:
            yield links(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    met = frame.repartition("group", "tile").sortWithinPartitions("group", "tile").select("group", "tile", *columns)
    return written(met.mapInArrow(run, "a long, b long").distinct(), "links")


def spanning_links(ids: np.ndarray, near: Callable) -> list[tuple[int, int]]:
    """Links that join the same members as all pairs with ``near(i, rest)`` would."""
    links, rest = [], np.arange(len(ids))
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            hit = near(reached.pop(), rest)
            links.extend((int(ids[root]), int(ids[i])) for i in rest[hit])
            reached.extend(rest[hit])
            rest = rest[~hit]
    return links


def may_link(i: int, rest: np.ndarray, sizes: np.ndarray, bits: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Whether sizes and sketches leave a link between set ``i`` and each of ``rest`` possible."""
    out = similarity.sizes_fit(sizes[rest], sizes[i])
    near = rest[out]
    apart = np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=np.int64)
    out[out] = apart <= similarity.most_different(sizes[near] + sizes[i])
    return out


def fold(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch of the same set with fewer words."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def _sketch_links(similarity: Similarity):
    def link(rows: pa.RecordBatch) -> list[tuple[int, int]]:
        ids, sizes = rows[2].to_numpy(), rows[3].to_numpy()
        raw = rows[4].to_pylist()
        words = np.array([len(r) // 8 for r in raw])
        if words.min() == words.max():
            bits = np.frombuffer(b"".join(raw), dtype=np.uint64).reshape(len(raw), -1)
            return spanning_links(ids, lambda i, rest: may_link(i, rest, sizes, bits, similarity))
        # Two sketches are compared at the width of the narrower one.
        at_width = {}
        for w in np.unique(words).tolist():
            at_width[w] = np.stack([fold(np.frombuffer(r, dtype=np.uint64), w) if len(r) >= 8 * w else np.zeros(w, np.uint64)
                                    for r in raw])

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            out = np.zeros(len(rest), dtype=bool)
            width = np.minimum(words[rest], words[i])
            for w in np.unique(width).tolist():
                out[width == w] = may_link(i, rest[width == w], sizes, at_width[w], similarity)
            return out

        return spanning_links(ids, near)

    return link


def _exact_links(similarity: Similarity):
    def link(rows: pa.RecordBatch) -> list[tuple[int, int]]:
        ids = rows[2].to_numpy()
        sets = [shingle_set(words, similarity.width) for words in _lists(rows[3])]
        sizes = np.array([len(s) for s in sets])
        bits = np.stack([narrow_sketch(s, WIDE_SKETCH_WORDS) for s in sets])

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            maybe = may_link(i, rest, sizes, bits, similarity)
            for j in np.flatnonzero(maybe):
                other = sets[rest[j]]
                at = np.minimum(np.searchsorted(sets[i], other), len(sets[i]) - 1)
                common = int((sets[i][at] == other).sum())
                maybe[j] = similarity.linked(common, len(sets[i]) + len(other) - common)
            return maybe

        return spanning_links(ids, near)

    return link


def numbered(documents: DataFrame) -> DataFrame:
    """The same rows with a number of their own in ``_row``, written once so that it stays the same."""
    return written(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def sharing_segments(keys: DataFrame, about: DataFrame) -> DataFrame:
    """Bring sets with a common segment together: ``group, tile, id, size, sketch``.

    Keys are counted and joined from one exchange, the largest of the whole
    search; a key's rows are two numbers each and are only streamed through.
    Both columns are filtered up front, because the join would otherwise add a
    filter to one side only and the exchange would be made twice.
    """
    keys = keys.where("id IS NOT NULL AND key IS NOT NULL").repartition("key")
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("who")).where("n > 1")
    # Segments on which exactly the same sets agree bring up the same candidates; one of them is enough.
    shared = shared.groupBy("n", "who").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.col("n") / TILE_SETS)
    return (keys.join(shared, "key").select("key", "id", F.explode(tiles(F.col("id"), blocks)).alias("tile"))
            .join(about, "id")
            .select(F.col("key").alias("group"), "tile", "id", "size", "sketch"))


def row_classes(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """``id, doc_id, n_shingles, component_id, kept`` of numbered rows.

    Rows are told apart by their number, so an id may be missing, repeated, or
    shared by different texts.  ``kept`` is the number of the one row that
    stands for the class, a row with its smallest ``doc_id`` if it has any.
    """
    texts = rows.select(F.col("_row").alias("id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = written(texts.select("id", "doc_id", word_hashes(F.col("text")).alias("words")).mapInArrow(
        _describe(similarity), "id long, doc_id long, size long, digest binary, sketch binary, keys array<long>"), "sets")
    # A text without shingles is like no other row but a repeat of its own id.
    alone = F.coalesce(F.concat(F.lit("id "), F.col("doc_id")), F.concat(F.lit("row "), F.col("id"))).cast("binary")
    sets = sets.withColumn("digest", F.when(F.col("size") > 0, F.col("digest")).otherwise(alone))

    distinct = written(sets.groupBy("digest").agg(F.min("id").alias("first"), F.min("doc_id").alias("least"),
                                                    F.coalesce(F.min_by("id", "doc_id"), F.min("id")).alias("best")), "distinct")
    repeats = sets.select("id", "digest").join(distinct, "digest").where("id > first").select("id")
    first = without_ids(sets.where("size > 0").select("id", "size", "sketch", "keys"), repeats, "id")
    about = first.select("id", "size", "sketch")
    met = sharing_segments(first.select("id", F.explode("keys").alias("key")), about)
    candidates = by_group(met, _sketch_links(similarity), *map(F.col, ("id", "size", "sketch")))
    groups = connected_components(candidates, "a", "b", "id").withColumnRenamed("component", "group")

    weight = groups.join(about, "id").groupBy("group").agg(F.sum("size").alias("n"), F.count("*").alias("m"))
    blocks = F.greatest(F.ceil(F.col("n") / TILE_SHINGLES), F.ceil(F.col("m") / TILE_SETS))
    placed = groups.join(weight, "group").select("id", "group", F.explode(tiles(F.col("id"), blocks)).alias("tile"))
    members = written(groups.select("id").orderBy("id"), "members")
    compared = (texts.join(members, "id", "left_semi").join(placed, "id").select("group", "tile", "id", "text"))
    links = by_group(compared, _exact_links(similarity), F.col("id"), word_hashes(F.col("text")).alias("words"))

    classes = connected_components(links, "a", "b", "first")
    names = distinct.join(classes, "first").groupBy("component").agg(
        F.min("least").alias("name"), F.coalesce(F.min_by("best", "least"), F.min("best")).alias("chosen"))
    classed = distinct.join(classes.join(names, "component"), "first", "left").select(
        "digest", F.coalesce("name", "least").alias("component_id"), F.coalesce("chosen", "best").alias("kept"))
    return sets.select("id", "doc_id", F.col("size").alias("n_shingles"), "digest").join(classed, "digest").drop("digest")


def near_copies(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The class of near copies of every document: ``doc_id, n_shingles, component_id``.

    A class holds the documents that links reach, directly or through others;
    it is named by its smallest ``doc_id``.  One row per input row.  Null,
    empty and blank texts have no shingles and are alone in their class.  Rows
    without id are compared like all others; a class of such rows only has no
    name.
    """
    rows = numbered(documents.select("doc_id", "text"))
    return row_classes(rows, similarity).select("doc_id", "n_shingles", "component_id")


def drop_near_copies(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Keep one row of every class of near copies, with the smallest id if the class has any.

    Repeated rows and rows without id count like all others.  Different texts
    that share an id are different documents and stay.
    """
    rows = numbered(documents)
    classes = row_classes(rows, similarity)
    return without_ids(rows, classes.where("id != kept").select("id"), "_row").select(documents.columns)


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return near_copies(spark.read.parquet(table_path(tables_dir, "documents")), Similarity(width=3, part=90, whole=100))
