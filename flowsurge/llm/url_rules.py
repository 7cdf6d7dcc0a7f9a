"""URL filters: the longest allow or block rule for each URL, by a sorted sweep.

A rule names a host and the start of a path, and holds for the host's subdomains
too. For one host, each rule covers an interval of sorted paths, and intervals of
a host are nested or apart. Sweeping URLs and interval ends in order, a stack of
open intervals tells which rule is innermost. A URL joins the sweep of each domain
above its host, with labels reversed (`org`, `org.example`), and its longest rule wins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A very common domain's URLs are dealt to this many sweeps; each has the domain's rules.
SPREAD = 64


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules from (verdict, rule) pairs such as ("block", "example.org/es/"), as `judge_urls` takes them."""
    return spark.createDataFrame(list(rules), "verdict string, rule string")


def _domains(host: Column) -> Column:
    """A host's domains with reversed labels: `a.b` gives `b` and `b.a`."""
    labels = F.reverse(F.split(host, r"\.", -1))
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))


def rule_edges(rules: DataFrame) -> DataFrame:
    """Per domain, the path positions where the innermost rule changes: (domain, at, rule, verdict).

    `rule` is NULL from a position on where no rule holds. Rules with a NULL
    are ignored; of equal rules the blocking one counts.
    """
    known = (
        rules.where("rule IS NOT NULL AND verdict IS NOT NULL")
        .withColumn("host", F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER))
        .groupBy(
            F.array_join(F.reverse(F.split("host", r"\.", -1)), ".").alias("domain"),
            F.expr("cast(substring(rule, length(host) + 1) AS binary)").alias("start"),
        )
        .agg(F.max(F.struct("verdict", "rule")).alias("own"))  # "block" sorts after "allow"
        .select("domain", "start", "own.rule", "own.verdict")
    )
    # 0xFF is above every UTF-8 byte, so start + 0xFF ends the interval of paths with that start.
    ends = F.expr(
        """array(struct(start AS at, true AS opens, rule, verdict),
                 struct(concat(start, X'FF') AS at, false AS opens, rule, verdict))"""
    )
    events = (
        known.select("domain", F.explode(ends).alias("event"))
        .groupBy("domain")
        .agg(F.sort_array(F.collect_list("event")).alias("events"))
    )
    none = "struct(cast(NULL AS string) AS rule, cast(NULL AS string) AS verdict)"
    swept = F.expr(
        f"""
        aggregate(events,
          struct(array({none}) AS stack, cast(array() AS array<struct<at: binary, rule: string, verdict: string>>) AS edges),
          (s, e) -> named_struct(
            'stack', if(e.opens, concat(s.stack, array(struct(e.rule AS rule, e.verdict AS verdict))), slice(s.stack, 1, size(s.stack) - 1)),
            'edges', s.edges || array(if(e.opens, struct(e.at AS at, e.rule AS rule, e.verdict AS verdict),
              struct(e.at AS at, s.stack[size(s.stack) - 2].rule AS rule, s.stack[size(s.stack) - 2].verdict AS verdict)))),
          s -> s.edges)
        """
    )
    return events.select("domain", F.explode(swept).alias("edge")).select("domain", "edge.*")


def judge_urls(
    pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow"
) -> DataFrame:
    """(key, host, path, rule, verdict) for each row; `default` is the verdict where no rule holds.

    NULL URLs and those without `://` have an empty host and path, which no
    rule fits. Repeated rows stay repeated. Other columns of `pages` are not read.
    """
    rows = (
        pages.select(F.struct(F.col(key).alias("key"), F.col(url).alias("url")).alias("page"))
        .groupBy("page")
        .agg(F.count("*").cast("int").alias("copies"))
        .withColumn("host", url_host(F.col("page.url")))
        .withColumn("path", url_path(F.col("page.url")))
    )
    asked = rows.select(
        F.explode(_domains(F.col("host"))).alias("domain"),
        F.pmod(F.xxhash64("page"), F.lit(SPREAD)).cast("int").alias("deal"),
        F.col("path").cast("binary").alias("at"),
        F.struct("page", "copies", "host", "path").alias("row"),
    )
    edges = rule_edges(rules).select(
        "domain",
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("deal"),
        "at",
        F.struct("rule", "verdict").alias("innermost"),
    )
    # At one position edges come first: intervals include their start, and no path equals an end.
    sweep = Window.partitionBy("domain", "deal").orderBy("at", F.col("row").isNotNull())
    found = (
        asked.unionByName(edges, allowMissingColumns=True)
        .withColumn("rule", F.last("innermost", ignorenulls=True).over(sweep.rowsBetween(Window.unboundedPreceding, 0)))
        .where("row IS NOT NULL")
    )
    longest = F.max_by("rule", F.struct(F.coalesce(F.length("rule.rule"), F.lit(-1)), F.length("domain")))
    return (
        found.groupBy("row")
        .agg(longest.alias("best"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("row.copies"))))
        .select(
            F.col("row.page.key").alias(key),
            "row.host",
            "row.path",
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )
