"""URL filter: a blocked Bloom filter in front of an exact hash join.

Listed entries are a host and a path prefix.  A url is looked up under each of
its parent domains and each listed prefix length.  The filter, one 64-bit block
for a few entries, turns most of these lookups away; what passes meets the list
in a hash join that removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.tables import read_table, stage

ENTRIES_PER_BLOCK = 4
BITS_PER_ENTRY = 4

# Host (with its subdomains), path prefix, verdict.
DEFAULT_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_part(url: str, part: int) -> Column:
    """Canonical host (1) or path (2) of a url; empty without ``://``."""
    found = F.regexp_extract(F.col(url), r"^(?s:.*?)://([^/?#]*)([^?#]*)", part)
    return F.coalesce(lower_ascii(found) if part == 1 else found, F.lit(""))


def _mask(hashed: str) -> Column:
    """The bits of an entry within its block."""
    bits = [F.expr(f"shiftleft(1L, cast(pmod(shiftright({hashed}, {8 + 6 * i}), 64) as int))") for i in range(BITS_PER_ENTRY)]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return mask


def bloom_blocks(listed: DataFrame, n_blocks: int) -> DataFrame:
    """The filter as a table: one row (__block, __bits) for each block in use."""
    hashed = listed.select(F.xxhash64("host", "path").alias("__h"))
    block = F.pmod(F.xxhash64("__h"), F.lit(n_blocks)).alias("__block")
    return hashed.groupBy(block).agg(F.bit_or(_mask("__h")).alias("__bits"))


def filter_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every url by the longest listed entry that covers it.

    ``rules`` has host, path and verdict.  Returns key, host, path, rule (null
    if none fits) and verdict (``allow`` if none fits), one row for each row of
    ``pages``.  Null urls and those without ``://`` have an empty host and path
    and meet no rule.  Of rules listed twice the smaller verdict holds; an empty
    list allows everything.
    """
    rules = stage(rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.min("verdict").alias("verdict")), "url-rules")
    n_rules = rules.count()
    # As many lengths as there are different ones: a few dozen, at most the longest path.
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    blocks = stage(bloom_blocks(rules, max(1, n_rules // ENTRIES_PER_BLOCK)), "url-bloom")

    # Pages with equal urls are judged once.
    judged = pages.select(F.col(key), url_part(url, 1).alias("host"), url_part(url, 2).alias("path"))
    sites = judged.where("host != ''").select("host", "path").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    lookups = (
        sites.select("host", "path", F.explode(parents).alias("__host"))
        .select("host", "path", "__host", F.explode(F.transform(fitting, lambda n: F.substring(F.col("path"), F.lit(1), n))).alias("__path"))
        .withColumn("__h", F.xxhash64("__host", "__path"))
        .withColumn("__block", F.pmod(F.xxhash64("__h"), F.lit(max(1, n_rules // ENTRIES_PER_BLOCK))))
        .withColumn("__mask", _mask("__h"))
    )
    possible = lookups.join(blocks, "__block").where(F.col("__bits").bitwiseAND(F.col("__mask")) == F.col("__mask"))
    listed = rules.select(F.col("host").alias("__host"), F.col("path").alias("__path"), "verdict")
    rule = F.concat("__host", "__path")
    best = (
        possible.join(listed, ["__host", "__path"])
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), "verdict")).alias("__best"))
    )
    return judged.join(best, ["host", "path"], "left").select(
        key, "host", "path", F.col("__best.rule").alias("rule"), F.coalesce("__best.verdict", F.lit("allow")).alias("verdict")
    )


def page_url_verdicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the url of every page by the default rules."""
    rules = spark.sql("select * from values " + ", ".join(map(str, DEFAULT_RULES)) + " as rules(host, path, verdict)")
    return filter_urls(read_table(spark, source_dir, "pages"), rules)
