"""Secret scanning with linking of multipart credentials, in built-in expressions only.

Strong candidates are reported wherever they stand: an assignment to a
password-like name, an access identifier, a long hexadecimal string.  Weak
candidates, such as a bare key-like string, an identifier or an endpoint, mean
little alone; they are reported only when a complementary part of a credential
stands within the same scope, a window of characters around them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import table_path

ASSIGN = r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

# Weak kinds, each with the strong or weak kinds that complete it to a usable credential.
KEY = r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[0-9a-z+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
IDENTIFIER = r"""(?i:(?:client_id|account_id|user_?name|user|login)["']?\x20{0,4}[:=]\x20{0,4}["']?)[A-Za-z0-9_.@-]{3,}"""
ENDPOINT = r"(?:https?|jdbc:[a-z]{2,12}|postgres|mysql|mongodb|redis|amqp|ftp)://[A-Za-z0-9_.:@/?&=%+~-]{4,}"
COMPLEMENTS = {
    "key": ("access", "identifier", "endpoint"),
    "identifier": ("assign", "hex", "key"),
    "endpoint": ("assign", "access", "hex", "key"),
}

SCOPE_CHARS = 256
PART = 128
ORDER = ("assign", "access", "hex", "key", "identifier", "endpoint")


def _parts(items: Column) -> Column:
    """An array that is not empty, cut into arrays of bounded length."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / PART).cast("int")), lambda i: F.slice(items, i * PART + 1, PART))


def _walk(items: Column, empty: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Go through an array with ``step(acc, item)``; ``acc`` holds a position ``at`` and the list ``out`` made so far.

    Every step copies the list, so it is made in parts of bounded length.
    """
    acc = lambda at, out: F.struct(at.alias("at"), out.alias("out"))
    return F.aggregate(_parts(items), acc(F.lit(0), F.slice(F.array(empty), 1, 0)), lambda whole, part: F.aggregate(
        part, acc(whole["at"], empty), step, lambda done: acc(done["at"], F.concat(whole["out"], F.array(done["out"])))),
        lambda whole: acc(whole["at"], F.flatten(whole["out"])))


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Spans of all leftmost non-overlapping matches, in code points.

    The text between matches gives the distances: a match starts after all
    earlier gaps and matches.
    """
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.zip_with(gaps, found, lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("size")))
    rank = ORDER.index(kind)
    empty = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + x["gap"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), (begin + x["size"]).alias("end"))
        return F.struct((begin + F.coalesce(x["size"], F.lit(0))).alias("at"),
                        F.when(x["size"].isNull(), acc["out"]).otherwise(F.concat(acc["out"], F.array(span))).alias("out"))

    spans = _walk(lengths, empty, step)["out"]
    if kind == "assign":
        # Too short a value is no secret; the match still takes up its place.
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
        spans = F.filter(spans, lambda x, i: F.length(F.element_at(values, i + 1)) >= 8)
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def _ranks(kinds) -> list[int]:
    return [ORDER.index(k) for k in kinds]


def _linked(spans: Column, scope: int) -> Column:
    """Keep strong spans, and weak ones with a complementary part at most ``scope`` characters away.

    Spans are sorted by start and a scope holds a bounded number of them, so
    each weak span looks only at its neighbours in the sorted array, at more of
    them the longer it is.
    """
    # Matches of one kind never overlap and the shortest has eight characters.
    reach = scope // 8 * len(ORDER)

    def keep(x: Column, i: Column) -> Column:
        first = F.greatest(i - reach, F.lit(0))
        inside = F.floor((x["end"] - x["start"]) / 8).cast("int") * len(ORDER)
        near = F.slice(spans, first + 1, inside + 2 * reach + 1)
        complete = F.lit(False)
        for kind, parts in COMPLEMENTS.items():
            complete = complete | ((x["rank"] == ORDER.index(kind)) & F.exists(
                near, lambda y: y["rank"].isin(_ranks(parts)) & (y["start"] < x["end"] + scope)
                & (y["end"] + scope > x["start"]) & ((y["end"] <= x["start"]) | (y["start"] >= x["end"]))))
        return (x["rank"] <= 2) | complete

    return F.filter(spans, keep)


def _text_of(spans: Column) -> Column:
    names = F.array(*map(F.lit, ORDER))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.element_at(names, x["rank"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def find_credentials(documents: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """Secrets of every text: ``doc_id, secrets``, sorted spans ``(start, rank, end)`` in code points.

    ``rank`` numbers the kinds of ``ORDER``.  One row per input row; null and
    empty texts have no spans.
    """
    return documents.select("doc_id", credentials_of(F.col("text"), scope).alias("secrets"))


def credentials_of(text: Column, scope: int = SCOPE_CHARS) -> Column:
    """Sorted spans ``(start, rank, end)`` of the secrets of a text."""
    text = F.coalesce(text, F.lit(""))
    kinds = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "key": KEY, "identifier": IDENTIFIER, "endpoint": ENDPOINT}
    parts = F.array_sort(F.concat(*(_spans(text, kind, pattern) for kind, pattern in kinds.items())))
    # The one-element array lets the parts be computed once and read several times.
    return F.element_at(F.transform(F.array(parts), lambda spans: _linked(spans, scope)), 1)


def credential_report(documents: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """Counts of the strong kinds, a digest of their spans and all spans, per document."""
    found = find_credentials(documents, scope)
    strong = F.filter("secrets", lambda x: x["rank"] <= 2)
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["rank"] == ORDER.index(kind))).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(_text_of(strong), 256).alias("base_sha256"),
                        _text_of(F.col("secrets")).alias("spans"))


def masked_text(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span, and every run of overlapping spans, replaced by ``mask``.

    Finding a place in a text means counting its characters from the start, so
    each part of the spans first cuts out its own stretch of the text.
    """
    state = lambda at, out: F.struct(at.alias("at"), out.alias("out"))
    none = F.array().cast("array<string>")

    def mask_part(whole: Column, part: Column) -> Column:
        base = whole["at"]
        stretch = F.substring(text, base + 1, F.greatest(F.array_max(F.transform(part, lambda x: x["end"])) - base, F.lit(0)))

        def step(acc: Column, x: Column) -> Column:
            fresh = F.array(F.substring(acc["stretch"], acc["at"] - base + 1, x["start"] - acc["at"]), F.lit(mask))
            return F.struct(F.greatest(acc["at"], x["end"]).alias("at"), acc["stretch"].alias("stretch"),
                            F.when(x["start"] < acc["at"], acc["out"]).otherwise(F.concat(acc["out"], fresh)).alias("out"))

        first = F.struct(base.alias("at"), stretch.alias("stretch"), none.alias("out"))
        return F.aggregate(part, first, step, lambda done: state(
            done["at"], F.concat(whole["out"], F.array(F.array_join(done["out"], "")))))

    rest = lambda acc: F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(_parts(spans), state(F.lit(0), none), mask_part, rest)).otherwise(text)


def mask_credentials(documents: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """The same rows and columns, with the secrets in ``text`` masked; ``n_chars``, if there, is counted anew."""
    masked = F.element_at(F.transform(F.array(credentials_of(F.col("text"), scope)),
                                      lambda spans: masked_text(F.col("text"), spans)), 1)
    out = documents.withColumn("text", masked)
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(kind))
    return out.select(documents.columns)


def credentials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the secrets of every document."""
    return credential_report(spark.read.parquet(table_path(tables_dir, "documents")))
