"""Column expressions for out-of-stock feed replies.

A reply body is JSON text.  A successful reply is an array of objects
keyed by ``product_id``, which may be a number or the same number as a
string; both give the same key text.  Everything here is a built-in
expression evaluated per row inside whole-stage code generation: a body is
parsed at most twice and no element leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a feed element, as text; store_id is converted afterwards so a
# quoted number still reads.
ELEMENT_SCHEMA = "struct<product_id:string,date:string,store_id:string,reason:string>"

OUTCOMES = ("auth_failed", "not_found", "server_error", "invalid_json", "not_array",
            "empty", "missing_key", "ok")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def accept_repeated_fields(spark: SparkSession) -> None:
    """Let an object repeat a field name, as JSON allows; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def strict_json(body) -> Column:
    """The one JSON value a body consists of, as a variant; null for anything else.

    The lenient JSON functions accept text after a value and single quotes.
    Inside brackets the strict parser takes a body for one element only if it
    is exactly one value.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit("]")))
    values = F.try_variant_get(wrapped, "$", "array<variant>")
    return F.when(F.size(values) == 1, F.element_at(values, 1))


def json_values(body) -> Column:
    """The elements of a JSON array body as variants; null unless the body is an array."""
    return F.try_variant_get(strict_json(body), "$", "array<variant>")


def json_elements(body) -> Column:
    """The elements of a JSON array body as JSON text; null unless the body is an array."""
    return F.when(json_values(body).isNotNull(), F.from_json(_col(body), "array<string>"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def extract_json_key(element, field: str = "product_id") -> Column:
    """The key of one element as text: a number's digits or the string as given."""
    return F.get_json_object(_col(element), f"$.{field}")


def parse_element(element) -> Column:
    """The documented fields of one element, with decoded text values."""
    s = F.from_json(_col(element), ELEMENT_SCHEMA)
    return F.struct(s["product_id"].alias("product_id"), s["date"].alias("date"),
                    s["store_id"].try_cast("bigint").alias("store_id"),
                    s["reason"].alias("reason"))


def explode_json_array(df: DataFrame, body: str = "body") -> DataFrame:
    """One row per array element, with its 0-based position; non-arrays give no rows."""
    return df.select("*", F.posexplode(json_elements(body)).alias("pos", "element"))


def format_load_date(ts) -> Column:
    """A timestamp or date reduced to its ``YYYY-MM-DD`` partition key."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def reply_summary(auth_status="auth_status", status="status", body="body") -> Column:
    """``outcome, elements, keys`` of one poll, from a reply that is parsed once as values and once as texts.

    The outcome is the first failing check, or ``ok``.  Elements and distinct
    key texts are counted for every array body, else null.
    """

    def judge(reply: Column) -> Column:
        values, texts = reply["values"], reply["texts"]
        keys = F.transform(texts, lambda e: extract_json_key(e))
        # Only an object can be read as a map.
        odd = F.exists(values, lambda e: F.try_variant_get(e, "$", "map<string,variant>").isNull())
        outcome = (F.when(_col(auth_status) != 200, "auth_failed")
                   .when(_col(status) == 404, "not_found")
                   .when(_col(status).isNull() | (_col(status) != 200), "server_error")
                   .when(~reply["valid"], "invalid_json")
                   .when(values.isNull(), "not_array")
                   .when(F.size(values) == 0, "empty")
                   .when(F.exists(keys, lambda k: k.isNull()) | odd, "missing_key")
                   .otherwise("ok"))
        count = lambda a: F.when(a.isNotNull(), F.size(a)).cast("int")
        return F.struct(outcome.alias("outcome"), count(values).alias("elements"),
                        count(F.array_distinct(F.filter(keys, lambda k: k.isNotNull()))).alias("keys"))

    def read(value: Column) -> Column:
        values = F.try_variant_get(value, "$", "array<variant>")
        texts = F.when(values.isNotNull(), F.from_json(_col(body), "array<string>"))
        return F.struct(value.isNotNull().alias("valid"), values.alias("values"), texts.alias("texts"))

    return _once(_once(strict_json(body), read), judge)


def fetch_outcome(auth_status="auth_status", status="status", body="body") -> Column:
    """Classify one poll: the first failing check, or ``ok``."""
    return reply_summary(auth_status, status, body)["outcome"]


def fetch_succeeded(outcome="outcome") -> Column:
    """A fetch lands data when every check passed; an empty array lands nothing."""
    return _col(outcome).isin("ok", "empty")
