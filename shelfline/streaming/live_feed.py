"""Poll the live out-of-stock feed on a schedule, land what it says and log every poll."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfline.config import STOCK_RESPONSES
from shelfline.plans.feed import classify_fetches, ingest_feed
from shelfline.sources import lake
from shelfline.sources.feed_source import poll

LOG = "polls/live"
LOGGED = f"interval_start timestamp, {STOCK_RESPONSES.ddl}"


def ask_feed(auth_url: str, data_url: str, credentials: str, transport: str | None = None) -> Callable[[DataFrame], DataFrame]:
    """How to ask the feed over HTTP for every due poll, in parallel; see ``stream_live_feed``."""
    options = {"auth_url": auth_url, "data_url": data_url, "auth_secret": credentials, "transport": transport}

    def ask(due: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    found = poll(options, row["request_date"].isoformat(), row["interval_end"].replace(tzinfo=None))
                    columns = [batch.schema.field("interval_start").type, pa.int64(), pa.date32(), batch.schema.field("interval_end").type,
                               pa.int32(), pa.int32(), pa.string()]
                    found = (row["interval_start"], *found[:2], row["interval_end"], *found[3:])
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(found, columns)],
                                                     names=["interval_start", *STOCK_RESPONSES.columns])

        return due.repartition("interval_start", "request_date").mapInArrow(run, LOGGED)

    return ask


def stream_live_feed(spark: SparkSession, due: DataFrame, ask: Callable[[DataFrame], DataFrame], lake_root: str, checkpoint: str,
                     available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Ask for everything that falls due and land the replies by the rules of the feed.

    ``due`` streams ``interval_start, interval_end, request_date``; ``ask``
    turns such rows into polls (``interval_start`` and the columns of a poll).
    Replies are written to the poll log before anything reads them.  A batch
    that is in the log is never asked again, also after a stop; only a stop
    between asking and writing repeats the requests of that one batch.  Failed
    polls are logged and reported like all others, and polling goes on.
    """

    def run(batch: DataFrame, number: int) -> None:
        kept = f"{lake_root.rstrip('/')}/{LOG}/batch={number}"
        if not lake.path_exists(spark, f"{kept}/_SUCCESS"):
            ask(batch.dropDuplicates(["interval_start", "request_date"])).write.mode("overwrite").parquet(kept)
        polls = spark.read.schema(LOGGED).parquet(kept).drop("interval_start")
        ingest_feed(spark, polls, lake_root, fail_on_error=False)

    writer = due.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def read_poll_log(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every poll so far: ``interval_start, request_date, fetch_id, outcome, keys``."""
    polls = spark.read.schema(LOGGED).parquet(f"{lake_root.rstrip('/')}/{LOG}")
    # One reply may answer the polls of several intervals.
    judged = classify_fetches(polls).select("fetch_id", "outcome", "keys")
    return polls.select("interval_start", "request_date", "fetch_id").join(judged, "fetch_id").select(
        "interval_start", "request_date", "fetch_id", "outcome", "keys")
