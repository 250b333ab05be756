"""Every document comes back from its pieces."""

import os
import time

import numpy as np
from pyspark.sql import functions as F

from shelfline.llm import pieces


def test_documents_come_back(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    want = documents.select("doc_id", F.length("text").cast("long"), F.sha2("text", 256))
    got = pieces.round_trip_job(spark, folder).select("doc_id", "decoded_chars", "decoded_sha256")
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 < want.count()


def test_long_texts_without_spaces():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    letters = np.random.default_rng(5).integers(0x4E00, 0x9000, 20_000)
    texts = ["".join(map(chr, letters)), "é" * 300 + "ab" * 200 + "漢字かな交じり文" * 50]
    encoder = pieces.Encoder(pieces.load_vocabulary(path))
    start = time.monotonic()
    found = encoder.encode(texts)
    assert time.monotonic() - start < 10
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    want = model.encode(texts)
    assert found.sizes.tolist() == [len(w) for w in want]
    assert found.flat.tolist() == [i for w in want for i in w]
