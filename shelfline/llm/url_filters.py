"""URL filters: a sorted range join of page addresses with rules for hosts and paths.

A rule names a host and the beginning of a path; it covers the host and all its
subdomains.  Written with its host labels reversed, a rule is a prefix, and all
keys with that prefix form one interval of the sorted order.  An address has
one such key for each enclosing domain.  Addresses and interval ends are sorted
together, and a sweep over the order keeps the stack of nested rules that are
open at each place; the innermost one is the longest rule that fits.

The order is cut into ranges, so any number of tasks share the sweep, however
many addresses one host has.  A range starts with the rule that the ranges
before it left open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.tables import written
from shelfline.session import table_path

# host, path, verdict
RULES = """VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                  ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)"""


def lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty if it is null or has no ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_edges(rules: DataFrame) -> DataFrame:
    """Where the innermost open rule changes: ``at, kind, top`` at both ends of every rule's interval.

    ``kind`` is 0 where a rule opens and 2 where it closes; addresses come in
    between.  ``top`` is the rule on top of the stack from there on, with null
    fields when the stack is empty.  Only rules for one host are nested.
    """
    prefix = F.concat(F.array_join(labels(F.col("host")), "."), F.col("path")).cast("binary")
    rule = F.struct(F.concat("host", "path").alias("rule"), "verdict")
    edges = rules.select("host", F.explode(F.array(
        F.struct(prefix.alias("at"), F.lit(0).alias("kind"), rule.alias("opened")),
        # No UTF-8 text holds this byte, so it follows every key that begins with the prefix.
        F.struct(F.concat(prefix, F.lit(b"\xff")).alias("at"), F.lit(2).alias("kind"), F.lit(None).alias("opened")))).alias("e")
    ).select("host", "e.*")
    depth = F.sum(1 - F.col("kind")).over(Window.partitionBy("host").orderBy("at", "kind"))
    # The top of a stack of some depth is the last rule that opened at this depth.
    top = F.last("opened", ignorenulls=True).over(Window.partitionBy("host", "depth").orderBy("at", "kind"))
    none = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    return edges.withColumn("depth", depth).select("at", "kind", F.when(F.col("depth") > 0, top).otherwise(none).alias("top"))


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each distinct ``host, path`` that any rule fits: ``host, path, rule, verdict``."""
    deepest = rules.select(F.max(F.size(labels(F.col("host"))))).first()[0] or 0
    level = F.explode(F.sequence(F.lit(1), F.least(F.lit(deepest), F.size(labels(F.col("host")))))).alias("level")
    keys = (addresses.where("host != ''").select("host", "path").distinct().select("host", "path", level) if deepest
            else addresses.select("host", "path", F.lit(0).alias("level")).limit(0))
    key = F.concat(F.array_join(F.slice(labels(F.col("host")), F.lit(1), F.col("level")), "."), F.col("path"))
    points = keys.select(key.cast("binary").alias("at"), F.lit(1).alias("kind"), "host", "path", "level")
    both = points.unionByName(rule_edges(rules), allowMissingColumns=True)
    # The host is part of the order so that a key shared by very many hosts can be split, too.
    ranges = written(both.repartitionByRange("at", "kind", "host").withColumn("part", F.spark_partition_id()), "ranges")

    edge = F.when(F.col("kind") != 1, F.struct("at", "kind"))
    left_open = ranges.groupBy("part").agg(F.max_by("top", edge).alias("top"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    opening = left_open.select("part", F.last("top", ignorenulls=True).over(before).alias("opening"))
    so_far = Window.partitionBy("part").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (ranges.withColumn("top", F.last("top", ignorenulls=True).over(so_far)).where("kind = 1").join(opening, "part")
             .withColumn("top", F.coalesce("top", "opening")).where("top.rule IS NOT NULL"))
    return swept.groupBy("host", "path").agg(F.max_by("top", "level").alias("top")).select("host", "path", "top.*")


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row; columns of these names are replaced.

    ``rules`` holds ``host, path, verdict``.  The longest rule that fits wins,
    first by host and then by path; of rules for the same host and path, the
    greatest verdict counts, so ``block`` beats ``allow``.  Rules without host,
    path or verdict are left out.  An address that no rule fits, a null one and
    one without host have no rule and the default verdict.  Rows travel with
    their columns, so select what is needed before.
    """
    host, path = host_and_path(F.col(url).cast("string"))
    rows = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    rules = (rules.dropna(subset=["host", "path", "verdict"]).where("host != ''")
             .groupBy(lower(F.col("host")).alias("host"), "path").agg(F.max("verdict").alias("verdict")))
    return (rows.join(fitting_rules(rows, rules), ["host", "path"], "left")
            .select(*[c for c in rows.columns if c not in ("host", "path")], "host", "path", "rule",
                    F.coalesce("verdict", F.lit(default)).alias("verdict")))


def url_filters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    return filter_urls(pages, spark.sql(f"SELECT * FROM {RULES}")).select("page_id", "host", "path", "rule", "verdict")


# The same results by testing every rule on every page.
URL_FILTERS_SQL = """
WITH rules(host, path, verdict) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                                           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
rest AS (SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages),
parts AS (SELECT page_id, lower(regexp_extract(rest, '^[^/?#]*')) AS host,
                 regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM rest)
SELECT page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host) * 10000 + length(r.path)) AS rule,
       coalesce(arg_max(r.verdict, length(r.host) * 10000 + length(r.path)), 'allow') AS verdict
FROM parts p LEFT JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY page_id, p.host, p.path
"""
