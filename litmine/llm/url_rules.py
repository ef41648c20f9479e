"""Judges web addresses by rules for hosts and paths, with a sorted sweep.

Host names are turned around (``www.example.com`` becomes ``com.example.www.``), so that a
rule for a domain is a prefix of the keys of all its subdomains: an interval in sorted order.
Addresses and rules are sorted together and swept once. At every address, the rule that began
last tells which nested rules may still be open, and the few that are prefixes of the address
are the active ones. A first sweep finds the active hosts and a second one, within each, the
active paths.

The sweep runs in ranges of the sorted keys. Each range starts with the rules that the ranges
before it left open, so a host with most of the addresses is spread over many tasks. All of
it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmine.session import materialize

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of an address; both are empty without ``://`` and for null.

    The host reaches from the first ``://`` to the next ``/``, ``?`` or ``#`` and has its A to Z
    lower-cased. The path reaches from there to the next ``?`` or ``#``.
    """
    begins = F.locate("://", url)
    rest = F.when(begins > 0, F.substring(url, begins + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _CAPITALS, _SMALL)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _turned(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _open_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``open`` to each point: all ``prefixes`` (column ``at``) that its ``at`` starts with.

    The prefixes that enclose a prefix are found among its own beginnings, so the only thing
    that is sorted with the points is one row for each prefix.
    """
    begins = prefixes.select("at").distinct()
    stacks = (begins.select("at", F.explode(F.sequence(F.lit(0), F.length("at"))).alias("size"))
              .select("at", F.substring("at", F.lit(1), F.col("size")).alias("outer"))
              .join(begins.withColumnRenamed("at", "outer"), "outer")
              .groupBy("at").agg(F.collect_list("outer").alias("stack")))
    columns = [c for c in points.columns if c != "at"]
    together = (points.withColumn("point", F.lit(True)).withColumn("stack", F.lit(None).cast("array<string>"))
                .unionByName(stacks.withColumn("point", F.lit(False)), allowMissingColumns=True))
    ranged = materialize(together.repartitionByRange("at", "point", *columns)
                         .withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    left_open = (ranged.groupBy("range").agg(F.max_by("stack", F.when(~F.col("point"), F.col("at"))).alias("last"))
                 .select("range", F.last("last", ignorenulls=True).over(before).alias("earlier")))
    sweep = Window.partitionBy("range").orderBy("at", "point").rowsBetween(Window.unboundedPreceding, 0)
    swept = (ranged.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
             .where("point").join(left_open, "range"))
    stack = F.coalesce("stack", "earlier", F.array().cast("array<string>"))
    return swept.select("at", *columns, F.filter(stack, lambda p: F.col("at").startswith(p)).alias("open"))


def judge_addresses(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
                    default: str = "allow") -> DataFrame:
    """One row (key, host, path, rule, verdict) for each row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains
    where the address's path starts with the rule's path. Of several that fit, the one with the
    most characters wins, then the one with the longer host, then ``block`` before ``allow``.
    ``rule`` is its host and path, or null where none fits; the verdict is then ``default``.
    Rules with a null are left out. Null addresses have an empty host and path.
    """
    host, path = address_parts(F.col(url))
    rules = rules.dropna(subset=["host", "path", "verdict"]).withColumn("host_key", _turned(F.col("host")))
    rules = rules.groupBy("host_key", "host", "path").agg(F.max("verdict").alias("verdict"))
    addresses = (pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
                 .withColumn("row", F.monotonically_increasing_id()).withColumn("at", _turned(F.col("host"))))
    hosts = _open_prefixes(addresses, rules.select(F.col("host_key").alias("at")))

    divide = F.lit("\n")
    places = hosts.select("key", "host", "path", "row", F.explode_outer("open").alias("domain")).withColumn(
        "at", F.concat(F.coalesce("domain", F.lit("")), divide, "path"))
    within = _open_prefixes(places.drop("domain"),
                            rules.select(F.concat("host_key", divide, "path").alias("at")))
    fitting = (within.select("key", "host", "path", "row", F.explode_outer("open").alias("at"))
               .join(rules.select(F.concat("host_key", divide, "path").alias("at"), "verdict",
                                  F.concat("host", "path").alias("rule"), F.length("host").alias("size")),
                     "at", "left"))
    longest = F.max_by(F.struct("rule", "verdict"),
                       F.when(F.col("rule").isNotNull(), F.struct(F.length("rule"), "size", "verdict")))
    return (fitting.groupBy("row", "key", "host", "path").agg(longest.alias("best"))
            .select(F.col("key").alias(key), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
