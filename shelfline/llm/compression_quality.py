"""Quality scoring by compression against good and bad dictionaries.

Two zstandard dictionaries are built from texts labelled good and bad.  A text
is cut into blocks, each block is compressed with either dictionary, and the
difference of the two sizes over the text's own size says which kind of text
it resembles.  A logistic calibration turns difference and size into a score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shelfline.llm.labelled import fit_logistic, held_out, labelled_sample, logistic
from shelfline.session import table_path

BLOCK = 1024
DICTIONARY_BYTES = 65_536
PIECE_BYTES = 300


def build_dictionary(texts: list[str], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary of at most ``size`` bytes, in pieces from places spread over the texts and within them."""
    blobs = [b for t in texts if (b := t.encode("utf-8", "replace"))]
    if not blobs:
        return b""
    count = size * len(blobs) // sum(min(len(b), PIECE_BYTES) for b in blobs)
    used = blobs if len(blobs) <= count else [blobs[i * len(blobs) // count] for i in range(count)]
    pieces = []
    for i, b in enumerate(used):
        each = count // len(used)
        if len(b) <= each * PIECE_BYTES:
            pieces.append(b)
            continue
        # Steps by the golden ratio reach openings, middles and ends alike.
        shift = i * 0.618034 % 1
        starts = [int((j + shift) / each * (len(b) - PIECE_BYTES)) for j in range(each)]
        pieces.extend(b[at:at + PIECE_BYTES] for at in starts)
    return b"".join(pieces)[:size]


class CompressionClassifier:
    """Sizes under both dictionaries, turned into a score between 0 and 1."""

    def __init__(self, good: bytes, bad: bytes, weights: np.ndarray | None = None):
        self.good, self.bad = good, bad
        self.weights = np.zeros(4) if weights is None else weights
        self._pair = None

    def __getstate__(self):
        return self.good, self.bad, self.weights

    def __setstate__(self, state):
        self.good, self.bad, self.weights = state
        self._pair = None

    def _compressors(self):
        if self._pair is None:
            self._pair = [zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False,
                                                   dict_data=zstandard.ZstdCompressionDict(
                                                       d, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if d else None)
                          for d in (self.good, self.bad)]
            for compressor, d in zip(self._pair, (self.good, self.bad)):
                if d:
                    compressor.compress(b"")
        return self._pair

    def features(self, text: str | None) -> tuple[float, float, float]:
        """(bad size - good size) / size, good size / size and bad size / size, over all blocks of the text."""
        raw = (text or "").encode("utf-8", "replace")
        if not raw:
            return 0.0, 0.5, 0.5
        good, bad = self._compressors()
        sizes = [(len(good.compress(raw[i:i + BLOCK])), len(bad.compress(raw[i:i + BLOCK])))
                 for i in range(0, len(raw), BLOCK)]
        g, b = (sum(s) / len(raw) for s in zip(*sizes))
        return b - g, g, b

    def score(self, texts) -> np.ndarray:
        return logistic(scaled(np.array([self.features(t) for t in texts], dtype=float).reshape(-1, 3)), self.weights)


def scaled(found: np.ndarray) -> np.ndarray:
    """Calibration inputs: the size difference, and how well the text compresses at all."""
    best = np.minimum(found[:, 1], found[:, 2])
    return np.column_stack([10 * found[:, 0], np.clip(best, 0, 1), np.log(np.clip(best, 1e-3, 1))])


def fit_compression(sample: list[tuple[str, int]]) -> CompressionClassifier:
    """Dictionaries from half of the texts, calibration on the other half, which the dictionaries have not seen."""
    parts = [[(t, y) for t, y in sample[i::2]] for i in (0, 1)]
    good, bad = (build_dictionary([t for t, y in parts[0] if y == k]) for k in (1, 0))
    model = CompressionClassifier(good, bad)
    rest = parts[1]
    if len({y for _, y in rest}) == 2:
        found = np.array([model.features(t) for t, _ in rest])
        model.weights = fit_logistic(scaled(found), np.array([y for _, y in rest], dtype=float), ridge=1e-4)
    return model


def quality_scores(documents: DataFrame, model: CompressionClassifier) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted`` (1 from a score of 0.3).

    The whole text is compressed, in blocks.  Null and empty texts get the
    score of a text that neither dictionary helps.
    """

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    scored = documents.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality with dictionaries built from the labelled ones."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return quality_scores(documents, fit_compression(labelled_sample(documents, labels, "quality")))
