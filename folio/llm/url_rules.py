"""Allow and block rules for web addresses, by host and path prefix."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: (host and path prefix, verdict); a rule holds for its host and all subdomains.
DEFAULT_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty if there is none."""
    rest = F.substring_index(url, "://", 1)
    after = F.substr(url, F.length(rest) + 4)
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path from the first ``/`` behind the host up to ``?`` or ``#``."""
    rest = F.substring_index(url, "://", 1)
    after = F.substr(url, F.length(rest) + 4)
    return F.coalesce(F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules as rows (rule, action), from pairs such as ``("example.org/es/", "block")``."""
    return spark.createDataFrame(list(rules), "rule string, action string")


def nested_rules(rules: DataFrame) -> DataFrame:
    """Each rule with the stack of rules around it, outermost first.

    A rule's key is its host with reversed labels plus its path prefix, so the
    urls it covers on one host are one interval of the sort order, and two
    rules' intervals are nested or apart. The stack holds every rule whose key
    is a prefix of this one's (itself included); it is found by an equi-join
    on the prefixes of the path. Of equal rules ``block`` wins.
    """
    keyed = (
        rules.where(F.col("rule").isNotNull())
        .select("rule", "action", F.instr("rule", "/").alias("_cut"))
        .select(
            "rule",
            "action",
            _reversed_host(F.when(F.col("_cut") > 0, F.expr("substr(rule, 1, _cut - 1)")).otherwise(F.col("rule"))).alias("site"),
            F.when(F.col("_cut") > 0, F.expr("substr(rule, _cut)")).otherwise(F.lit("")).alias("prefix"),
        )
        .groupBy("site", "prefix")
        .agg(F.min("rule").alias("rule"), F.max("action").alias("action"))
    )
    around = keyed.select("site", F.col("prefix").alias("_outer"), F.struct(F.length("prefix").alias("size"), "prefix", "rule", "action").alias("_r"))
    return (
        keyed.withColumn("_outer", F.explode(F.expr("transform(sequence(0, length(prefix)), n -> substr(prefix, 1, n))")))
        .join(around, ["site", "_outer"])
        .groupBy("site", "prefix")
        .agg(F.array_sort(F.collect_list("_r")).alias("stack"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow", slices: int = 32) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest rule that fits a url decides; where none fits, ``rule`` is
    null and ``verdict`` is ``default``. A url that is null or has no ``://``
    has an empty host and path and fits no rule. Every input row comes back
    once, repeats included; input columns named like the added ones are
    replaced. Pass only the columns to keep: rows are shuffled.

    Each url is looked up under its host and every parent domain that has
    rules. Within a domain, urls and rules are sorted together by path and a
    sweep carries the stack of the last rule begun; the innermost of its rules
    that is a prefix of the url fits. A domain's urls are dealt into
    ``slices`` sweeps, and its rules are repeated in each, so a domain that
    holds most urls is no single task.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    stacks = nested_rules(rules).checkpoint()
    sites = stacks.select(F.col("site").alias("_site")).distinct()
    rows = pages.select(
        F.monotonically_increasing_id().alias("_row"),
        F.struct(*[F.col(f"`{c}`") for c in kept], url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")).alias("_page"),
    )
    # The first entry, null, keeps rows that no rule's domain covers.
    labels = F.split(_reversed_host(F.col("_page.host")), r"\.")
    parents = F.transform(F.sequence(F.lit(0), F.size(labels)), lambda n: F.when(n > 0, F.array_join(F.slice(labels, 1, n), ".")))
    looked_up = (
        rows.withColumn("_site", F.explode(parents))
        .join(sites.withColumn("_ruled", F.lit(True)), "_site", "left")
        .where(F.col("_site").isNull() | F.col("_ruled"))
        .select(
            "_site",
            F.when(F.col("_site").isNull(), F.col("_row")).otherwise(F.pmod(F.xxhash64("_row"), F.lit(slices))).alias("_slice"),
            F.col("_page.path").alias("_key"),
            F.lit(1).alias("_kind"),
            "_row",
            "_page",
            F.lit(None).cast(stacks.schema["stack"].dataType).alias("_stack"),
        )
    )
    begun = stacks.select(
        F.col("site").alias("_site"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("_slice"),
        F.col("prefix").alias("_key"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("long").alias("_row"),
        F.lit(None).cast(looked_up.schema["_page"].dataType).alias("_page"),
        F.col("stack").alias("_stack"),
    )
    sweep = Window.partitionBy("_site", "_slice").orderBy("_key", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    fits = F.filter("_open", lambda r: F.startswith(F.col("_key"), r["prefix"]))
    found = (
        looked_up.unionByName(begun)
        .withColumn("_open", F.last("_stack", ignorenulls=True).over(sweep))
        .where(F.col("_kind") == 1)
        .withColumn("_fit", F.try_element_at(fits, F.lit(-1)))
    )
    longest = F.max(F.when(F.col("_fit").isNotNull(), F.struct(F.length("_fit.rule").alias("n"), F.length("_site").alias("s"), F.col("_fit.rule").alias("rule"), F.col("_fit.action").alias("action"))))
    return (
        found.groupBy("_row")
        .agg(F.first("_page").alias("_page"), longest.alias("_best"))
        .select("_page.*", F.col("_best.rule").alias("rule"), F.coalesce("_best.action", F.lit(default)).alias("verdict"))
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url judged by the default rules."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, DEFAULT_RULES)).select("page_id", "host", "path", "rule", "verdict")
