"""The out-of-stock feed as a Spark data source: one input partition per request date.

Each partition trades the stored credential for a token, then requests the
feed for its date once, and yields one poll row in the ``stock_responses``
layout (fetch id, request date, fetch time, token status, data status and
body).  HTTP errors are recorded as data, never raised inside the task, so
one failing date does not stop the others; ``plans.feed.ingest_feed`` then
lands the successful polls and reports the rest.

The token is sent as ``Authorization: JWT <token>``.  Neither the credential
nor the token is logged or written to a column.

The transport is a callable ``transport(method, url, headers, body, params)``
returning ``(status, text)``, named by the ``transport`` option as
``module:function`` so executors can import it; the default uses
``urllib`` from the standard library.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import hashlib

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = ("fetch_id bigint, request_date date, fetched_at timestamp, auth_status int, "
          "status int, body string")


def http_transport(method, url, headers, body, params):
    """Plain HTTP through urllib; returns (status, text), status 0 when no reply came."""
    import http.client
    import urllib.error
    import urllib.parse
    import urllib.request

    if params:
        url = f"{url}?{urllib.parse.urlencode(params)}"
    data = None if body is None else body.encode("utf-8")
    req = urllib.request.Request(url, data=data, method=method, headers=headers or {})
    try:
        with urllib.request.urlopen(req, timeout=60) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException, UnicodeDecodeError):  # refused, timed out, cut short or not text
        return 0, ""


def load_transport(name: str):
    module, _, func = name.partition(":")
    return getattr(importlib.import_module(module), func)


def fetch_id_for(run_id: str, request_date: str) -> int:
    """A stable id for one poll of one date within a run."""
    digest = hashlib.blake2b(f"{run_id}|{request_date}".encode(), digest_size=8).digest()
    return int.from_bytes(digest) >> 1


class _DatePartition(InputPartition):
    def __init__(self, request_date: str):
        super().__init__(request_date)
        self.request_date = request_date


class FeedReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.options = options
        self.dates = [d.strip() for d in options.get("dates", "").split(",") if d.strip()]

    def partitions(self):
        return [_DatePartition(d) for d in self.dates]

    def read(self, partition):
        yield poll(self.options, partition.request_date)


def poll(options: dict, date: str, asked_at: dt.datetime | None = None) -> tuple:
    """Ask for one date: a token first, then the data.  One poll row, whatever comes back.

    ``asked_at`` is the moment a scheduled poll was due; the request carries it
    as its ``Date``.
    """
    transport = load_transport(options.get("transport") or "shelfline.sources.feed_source:http_transport")
    asked_at = asked_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = (fetch_id_for(f"{options.get('run_id', '')}{asked_at if 'run_id' not in options else ''}", date), dt.date.fromisoformat(date), asked_at)
    sent = {"Date": asked_at.strftime("%a, %d %b %Y %H:%M:%S GMT")}
    auth_status, auth_text = transport("POST", options["auth_url"], {"Content-Type": "application/json", **sent},
                                       options.get("auth_secret", "{}"), None)
    if auth_status != 200:
        return (*row, auth_status, None, None)
    try:
        token = json.loads(auth_text)["access_token"]
    except (ValueError, KeyError, TypeError):
        return (*row, 502, None, None)
    return (*row, auth_status, *transport("GET", options["data_url"], {"Authorization": f"JWT {token}", **sent}, None, {"date": date}))


class FeedDataSource(DataSource):
    """``spark.read.format("out_of_stock_feed")``; options auth_url, data_url,
    auth_secret (the credential JSON; redacted in plans), dates (comma-separated),
    run_id and transport."""

    @classmethod
    def name(cls):
        return "out_of_stock_feed"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return FeedReader(self.options, schema)


def scan_feed(spark, auth_url: str, data_url: str, credentials: str, dates, run_id: str,
              transport: str | None = None):
    """Poll the feed once per date in parallel; one row per poll."""
    spark.dataSource.register(FeedDataSource)
    reader = (spark.read.format("out_of_stock_feed")
                   .option("auth_url", auth_url).option("data_url", data_url)
                   .option("auth_secret", credentials).option("run_id", run_id)
                   .option("dates", ",".join(str(d) for d in dates)))
    if transport:
        reader = reader.option("transport", transport)
    return reader.load()
