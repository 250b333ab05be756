"""The text pipeline: from raw documents to token sequences.

Each stage takes (spark, docs, tables_dir) and gets what the stage before it
kept, read back from Parquet.  All but the last return the columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.credentials import mask_credentials
from shelfline.llm.decontamination import drop_leaks
from shelfline.llm.labelled import labelled_sample
from shelfline.llm.near_copies import drop_near_copies
from shelfline.llm.pieces import encode_documents
from shelfline.llm.toxicity import fit_toxicity, toxicity_score
from shelfline.session import scratch_dir, table_path


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the clause grammar scores 0.5 or more."""
    documents, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    grammar = fit_toxicity(labelled_sample(documents, labels, "toxic"))
    return docs.where(toxicity_score(grammar, F.col("text")) < 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near copies."""
    return drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exactly or with few edits."""
    return drop_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask every secret found; the documents stay."""
    return mask_credentials(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts with the vocabulary of TOKENIZER_DIR."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("sentencepiece encoding", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stage's result written and read again."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    path = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
