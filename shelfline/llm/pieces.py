"""SentencePiece encoding and decoding as a batched Viterbi search in numpy.

Words of equal length advance together: for every end position the hashes of
all substrings that end there probe the sorted hashes of the vocabulary, and
the best piece of each word is kept as a back pointer.  A merge-based
vocabulary defines its segmentation by merge order rather than by a sum of
scores; there a step is open only if the merges would leave a boundary between
the two pieces, which leaves exactly the segmentation that merging gives.
"""

from __future__ import annotations

import ctypes
import gc
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import table_path

BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = "▁"
# A word is the white space before it and the letters up to the next white space.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NONE = -1
BYTES_FROM = 1 << 30
ROWS_AT_ONCE = 1000
LONG_WORD = 64


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def pairs(letters: np.ndarray) -> np.ndarray:
    """Each letter and the one after it as one number."""
    return (letters[:-1].astype(np.uint64) << np.uint64(32)) | letters[1:]


def prefix_hashes(rows: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all beginnings of equally long rows of code points, modulo 2**64."""
    out = np.zeros((rows.shape[0], rows.shape[1] + 1), dtype=np.uint64)
    for i in range(rows.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + rows[:, i].astype(np.uint64) + np.uint64(1)
    return out


class Vocabulary:
    """Piece hashes in sorted order, with scores, kinds and the last merge of every piece."""

    def __init__(self, pieces: list[str], scores: list[float], merges: bool, unknown: int, byte_ids: list[int] | None,
                 special: set[int], dummy_prefix: bool = True):
        self.pieces, self.merges, self.unknown, self.byte_ids = pieces, merges, unknown, byte_ids
        self.special, self.dummy_prefix = special, dummy_prefix
        usable = [i for i in range(len(pieces)) if i not in special and pieces[i]]
        self.longest = max((len(pieces[i]) for i in usable), default=1)
        self.powers = np.cumprod(np.r_[np.uint64(1), np.repeat(BASE, self.longest)], dtype=np.uint64)
        hashes = np.zeros(len(pieces), dtype=np.uint64)
        for i in usable:
            hashes[i] = prefix_hashes(codes(pieces[i])[None, :])[0, -1]
        self.hashes = hashes
        self.sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        ids = np.array(usable, dtype=np.int64)
        order = np.argsort(hashes[ids], kind="stable")
        self.keys, self.ids = hashes[ids][order], ids[order]
        # Most substrings are no piece; a bit per hash prefix tells so without a search.
        self.likely = np.zeros(1 << 22, dtype=bool)
        self.likely[self.keys >> np.uint64(42)] = True
        if len(np.unique(self.keys)) != len(self.keys):
            raise ValueError("two vocabulary pieces are equal or share a hash")
        self.scores = np.asarray(scores, dtype=np.float64)
        within = codes("".join(pieces[i] + "\n" for i in usable))
        self.neighbours = np.unique(pairs(within))
        if merges:
            self._order_merges(usable)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece numbers of substring hashes, ``NONE`` where the vocabulary has no such piece."""
        out = np.full(len(hashes), NONE, dtype=np.int64)
        likely = np.flatnonzero(self.likely[hashes >> np.uint64(42)])
        wanted = hashes[likely]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        hit = self.keys[at] == wanted
        out[likely[hit]] = self.ids[at[hit]]
        return out

    def _order_merges(self, usable: list[int]) -> None:
        """Rank pieces by merge order and find the two parts each was last merged from."""
        n = len(self.pieces)
        by_score = sorted((i for i in usable if self.sizes[i] > 1), key=lambda i: (-self.scores[i], i))
        self.rank = np.zeros(n, dtype=np.int64)
        self.rank[by_score] = np.arange(1, len(by_score) + 1)
        self.left, self.right = np.full(n, NONE), np.full(n, NONE)
        number = {self.pieces[i]: i for i in usable}
        for i in by_score:
            parts = merge(self.pieces[i], number, self.rank, until=2)
            if len(parts) == 2 and parts[0] in number and parts[1] in number:
                self.left[i], self.right[i] = number[parts[0]], number[parts[1]]

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging keeps the boundary between neighbouring pieces ``a`` and ``b``.

        Undo the merges of both pieces from the latest to the first.  The
        boundary falls if at some stage the two parts beside it form a piece
        that ranks before the merge that was just undone.
        """
        a, b = a.copy(), b.copy()
        open_ = np.ones(len(a), dtype=bool)
        # When the part last taken back was merged: twice its rank, and one more on the right side,
        # because equal merges happen from left to right.
        limit = np.full(len(a), np.iinfo(np.int64).max)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            joined = self.find(self.hashes[x] * self.powers[np.minimum(self.sizes[y], self.longest)] + self.hashes[y])
            rank = np.where((joined != NONE) & (self.sizes[x] + self.sizes[y] <= self.longest), 2 * self.rank[joined], np.iinfo(np.int64).max)
            falls = rank < limit[live]
            open_[live[falls]] = False
            rx, ry = self.rank[x], self.rank[y]
            done = (rx == 0) & (ry == 0)
            left = rx > ry
            go = ~falls & ~done
            l, r = live[go & left], live[go & ~left]
            limit[l], a[l] = 2 * self.rank[a[l]], self.right[a[l]]
            limit[r], b[r] = 2 * self.rank[b[r]] + 1, self.left[b[r]]
            live = live[go]
            live = live[(a[live] != NONE) & (b[live] != NONE)]
        return open_


def merge(word: str, number: dict[str, int], rank: np.ndarray, until: int = 1) -> list[str]:
    """Merge neighbouring parts of a word, best rank first and then leftmost, until no merge or ``until`` parts are left."""
    parts = list(word)
    while len(parts) > until:
        ranks = [(rank[number[x + y]], i) for i, (x, y) in enumerate(zip(parts, parts[1:])) if x + y in number]
        if not ranks:
            break
        i = min(ranks)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read the pieces of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(n)]
    byte_ids = [i for i in range(n) if model.is_byte(i)]
    special = {i for i in range(n) if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    scores = [model.get_score(i) for i in range(n)]
    # Merge-based models number their merges: the scores are whole numbers that fall one by one.
    merges = all(float(s).is_integer() for s in scores)
    first = model.encode("a", out_type=str)
    return Vocabulary(pieces, scores, merges, model.unk_id(), byte_ids or None, special, "".join(first).startswith(SPACE))


def segment(rows: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Back pointers for equally long words: the piece that ends at each position of the best segmentation.

    A letter outside the vocabulary becomes ``BYTES_FROM`` plus its code point.
    """
    count, length = rows.shape
    hashes = prefix_hashes(rows)
    piece = np.full((count, length + 1), NONE, dtype=np.int64)
    best = np.full((count, length + 1), -np.inf)
    best[:, 0] = 0
    floor = vocabulary.scores.min(initial=0) - 10
    for end in range(1, length + 1):
        for size in range(min(end, vocabulary.longest), 0, -1):
            start = end - size
            live = np.flatnonzero(best[:, start] > -np.inf)
            if vocabulary.merges:
                live = live[piece[live, end] == NONE]
            found = vocabulary.find(hashes[live, end] - hashes[live, start] * vocabulary.powers[size])
            known = found != NONE
            if size == 1:
                letters = rows[live, start].astype(np.int64) + BYTES_FROM
                found = np.where(known, found, letters)
                score = np.where(known, vocabulary.scores[np.where(known, found, 0)], floor)
            else:
                live, found = live[known], found[known]
                score = vocabulary.scores[found]
            if vocabulary.merges and start:
                before = piece[live, start]
                both = (before < BYTES_FROM) & (found < BYTES_FROM)
                keep = np.ones(len(live), dtype=bool)
                keep[both] = vocabulary.apart(before[both], found[both])
                live, found, score = live[keep], found[keep], score[keep]
            total = best[live, start] + score
            better = total > best[live, end]
            live = live[better]
            piece[live, end], best[live, end] = found[better], total[better]
    return piece


class Ragged:
    """Lists of numbers, stored end to end."""

    def __init__(self, flat: np.ndarray, sizes: np.ndarray):
        self.flat, self.sizes = flat, sizes
        self.starts = np.cumsum(sizes) - sizes

    def take(self, which: np.ndarray) -> np.ndarray:
        """The numbers of the chosen lists, end to end."""
        sizes = self.sizes[which]
        shift = self.starts[which] - (np.cumsum(sizes) - sizes)
        return self.flat[np.repeat(shift, sizes) + np.arange(sizes.sum())]


def cut_long_words(words: list[str], vocabulary: Vocabulary) -> tuple[list[str], np.ndarray]:
    """The parts of all words in order, and the number of the word each part belongs to.

    Words over ``LONG_WORD`` letters, such as lines of a script without spaces,
    are cut between letters that stand side by side in no piece: no piece
    crosses there, so the parts can be segmented by themselves.
    """
    parts, owners = [], []
    for number, word in enumerate(words):
        if len(word) <= LONG_WORD:
            parts.append(word)
            owners.append(number)
            continue
        beside = pairs(codes(word))
        at = np.minimum(np.searchsorted(vocabulary.neighbours, beside), len(vocabulary.neighbours) - 1)
        cuts = np.flatnonzero(vocabulary.neighbours[at] != beside) + 1
        ends = [0, *cuts.tolist(), len(word)]
        parts.extend(word[a:b] for a, b in zip(ends, ends[1:]))
        owners.extend([number] * (len(ends) - 1))
    return parts, np.array(owners, dtype=np.int64)


def encode_words(words: list[str], vocabulary: Vocabulary) -> Ragged:
    """Pieces of every word."""
    parts, owners = cut_long_words(words, vocabulary)
    found = encode_parts(parts, vocabulary)
    return Ragged(found.flat, np.bincount(owners, weights=found.sizes, minlength=len(words)).astype(np.int64))


def encode_parts(words: list[str], vocabulary: Vocabulary, cells: int = 1_000_000) -> Ragged:
    """Pieces of every word; words of one length are segmented together, at most ``cells`` letters at a time."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    order, flats, counts = [], [], []
    for length in np.unique(lengths):
        group = np.flatnonzero(lengths == length)
        step = max(1, cells // int(length))
        for part in (group[i:i + step] for i in range(0, len(group), step)):
            rows = codes("".join([words[i] for i in part])).reshape(len(part), length)
            flat, sizes = trace(segment(rows, vocabulary), vocabulary)
            order.append(part)
            flats.append(flat)
            counts.append(sizes)
    if not order:
        return Ragged(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
    back = np.empty(len(words), dtype=np.int64)
    back[np.concatenate(order)] = np.arange(len(words))
    found = Ragged(np.concatenate(flats), np.concatenate(counts))
    return Ragged(found.take(back), found.sizes[back])


def trace(back: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Follow the back pointers of all words at once; the pieces of each word in order, and their number."""
    live = np.arange(len(back))
    end = np.full(len(back), back.shape[1] - 1)
    owners, pieces = [], []
    while len(live):
        found = back[live, end[live]]
        owners.append(live)
        pieces.append(found)
        end[live] -= np.where(found < BYTES_FROM, vocabulary.sizes[np.where(found < BYTES_FROM, found, 0)], 1)
        live = live[end[live] > 0]
    owner, piece = np.concatenate(owners[::-1]), np.concatenate(pieces[::-1])
    return piece[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(back))


def spell_out(found: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Replace letters outside the vocabulary by the pieces of their bytes, or by the unknown piece."""
    at = np.flatnonzero(found.flat >= BYTES_FROM)
    if not len(at):
        return found
    letters, which = np.unique(found.flat[at], return_inverse=True)
    spelled = [[vocabulary.byte_ids[b] for b in chr(x - BYTES_FROM).encode("utf-8", "replace")]
               if vocabulary.byte_ids else [vocabulary.unknown] for x in letters.tolist()]
    repeat = np.ones(len(found.flat), dtype=np.int64)
    repeat[at] = np.array([len(x) for x in spelled])[which]
    flat = np.repeat(found.flat, repeat)
    place = (np.cumsum(repeat) - repeat)[at]
    for letter, ids in enumerate(spelled):
        for i, number in enumerate(ids):
            flat[place[which == letter] + i] = number
    owner = np.repeat(np.arange(len(found.sizes)), found.sizes)
    return Ragged(flat, np.bincount(owner, weights=repeat, minlength=len(found.sizes)).astype(np.int64))


class Encoder:
    """Encodes texts and keeps the pieces of recently seen words, at most ``remember`` of them."""

    def __init__(self, vocabulary: Vocabulary, remember: int = 250_000):
        self.vocabulary, self.remember = vocabulary, remember
        self._forget()

    def _forget(self):
        self.numbers: dict[str, int] = {}
        self.known = Ragged(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))

    def encode(self, texts: list[str | None]) -> Ragged:
        """Piece numbers of whole texts; null and empty texts have none."""
        if len(self.numbers) > self.remember:
            self._forget()
        numbers, start = self.numbers, len(self.numbers)
        first = SPACE if self.vocabulary.dummy_prefix else ""
        words = []
        for text in texts:
            found = WORD.findall(first + text.replace(" ", SPACE)) if text else ()
            words.append(np.fromiter([numbers.setdefault(w, len(numbers)) for w in found], dtype=np.int64, count=len(found)))
        fresh = spell_out(encode_words(list(islice(numbers, start, None)), self.vocabulary), self.vocabulary)
        self.known = Ragged(np.concatenate([self.known.flat, fresh.flat]), np.concatenate([self.known.sizes, fresh.sizes]))
        sizes = np.array([self.known.sizes[w].sum() for w in words], dtype=np.int64)
        return Ragged(self.known.take(np.concatenate(words)) if words else self.known.flat[:0], sizes)


class Decoder:
    """Puts texts together from lists of piece numbers, without a Python number for each piece."""

    def __init__(self, vocabulary: Vocabulary):
        raw = [p.replace(SPACE, " ").encode("utf-8", "replace") for p in vocabulary.pieces]
        for value, i in enumerate(vocabulary.byte_ids or []):
            raw[i] = bytes([value])
        self.raw = np.array(raw, dtype=object)
        self.dummy_prefix = vocabulary.dummy_prefix

    def decode(self, encoded: pa.ListArray) -> list[str | None]:
        """The texts that lists of piece numbers stand for; null stays null."""
        offsets, flat = encoded.offsets.to_numpy(), encoded.values.to_numpy()
        out = []
        for start, end, missing in zip(offsets, offsets[1:], encoded.is_null()):
            text = b"".join(self.raw[flat[start:end]].tolist()).decode("utf-8", "replace")
            text = text[1:] if self.dummy_prefix and text.startswith(" ") else text
            out.append(None if missing.as_py() else text)
        return out


def give_back_memory() -> None:
    """Return to the system what earlier tasks of a reused worker needed and it still holds."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):
        libc.malloc_trim(0)


def _as_lists(found: Ragged, texts: pa.Array) -> pa.Array:
    offsets = np.r_[0, np.cumsum(found.sizes)].astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.flat.astype(np.int32)))
    return pc.if_else(texts.is_null(), pa.scalar(None, lists.type), lists)


def encode_column(frame: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key`` and ``piece_ids``, the pieces of the whole text.

    A null text gives null, an empty one an empty list.  Letters outside the
    vocabulary are spelled out in bytes where it has byte pieces.
    """
    encoder = Encoder(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, batch.num_rows, ROWS_AT_ONCE)):
                ids = _as_lists(encoder.encode(part[1].to_pylist()), part[1])
                yield pa.RecordBatch.from_arrays([part[0], ids], names=["key", "piece_ids"])

    chosen = frame.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(run, f"key {kind}, piece_ids array<int>").withColumnRenamed("key", key)


def decode_column(frame: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", ids: str = "piece_ids") -> DataFrame:
    """One row per input row: ``key`` and ``text``, put together from its pieces; null stays null."""
    decoder = Decoder(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(decoder.decode(batch[1]), pa.string())
            yield pa.RecordBatch.from_arrays([batch[0], texts], names=["key", "text"])

    chosen = frame.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(run, f"key {kind}, text string").withColumnRenamed("key", key)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_pieces, piece_ids`` of every document."""
    found = encode_column(documents, load_vocabulary(model_file))
    return found.select("doc_id", F.when(F.col("piece_ids").isNull(), 0).otherwise(F.size("piece_ids")).cast("long").alias("n_pieces"), "piece_ids")


def with_decoded(encoded: DataFrame, model_file: str) -> DataFrame:
    """The same rows with ``decoded_chars`` and ``decoded_sha256`` of the text that ``piece_ids`` decode to."""
    decoder = Decoder(load_vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, batch.num_rows, ROWS_AT_ONCE)):
                texts = decoder.decode(part["piece_ids"])
                sizes = pa.array([None if t is None else len(t) for t in texts], pa.int64())
                digests = pa.array([None if t is None else hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, sizes, digests],
                                                 names=[*part.schema.names, "decoded_chars", "decoded_sha256"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{kinds}, decoded_chars long, decoded_sha256 string")


def round_trip_job(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode every document and decode its pieces again.

    The model file is the one given, by default ``piece_bpe_32k.model`` in TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_decoded(encode_documents(spark.read.parquet(table_path(tables_dir, "documents")), model_file), model_file)
