"""URL filtering: rules first, then trust and distrust that spread over the links between hosts.

Rules name a host with its subdomains and a path prefix. Pages that no rule fits
are judged by their host. Personalised PageRank carries trust along the links
from hosts with allowed pages; run over the reversed links from hosts with
blocked pages, it carries distrust to hosts that link to them. Links are those
in the pages, and the ones between a host and its parent domain, both ways.
Everything is a join or an aggregation of host rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.sources.scratch import Scratch

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
# A host is distrusted from as much distrust on as this share of blocked pages gives it by itself.
LEAST_BLOCKED = 0.1
# The mass that could still move after so many steps is below a twentieth.
STEPS = 20

# Host, path and verdict of the production rules.
RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?:href|src|HREF|SRC)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty for a null or a text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def best_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``size``, ``rule`` and ``verdict``; null if none does."""
    options = [
        F.when(
            ((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)),
            F.struct(F.lit(len(h) + len(p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")),
        )
        for h, p, v in rules
    ]
    return F.array_max(F.array(*options))


def _spread(scratch: Scratch, name: str, links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank ``(host, score)`` over ``src, dst, share`` from ``host, seed``."""
    scores = seeds.select("host", F.col("seed").alias("score"))
    for _ in range(STEPS):
        moved = links.join(scores, links.src == scores.host).select(
            F.col("dst").alias("host"), (DAMPING * F.col("share") * F.col("score")).alias("score")
        )
        begun = seeds.select("host", ((1 - DAMPING) * F.col("seed")).alias("score"))
        scores = scratch.keep(moved.unionByName(begun).groupBy("host").agg(F.sum("score").alias("score")), name)
    return scores


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. A url that is null or has
    no ``://`` has an empty host and path and is allowed. A page without a rule is blocked when its host
    has more distrust than trust, and as much as a tenth of its pages being blocked would give it. So a few
    blocked pages don't condemn a large host. A host that neither reaches is allowed. Null html has no links,
    repeated rows are judged one by one, and an empty table gives no rows.
    """
    scratch = Scratch(pages.sparkSession, "url-trust")
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "best", best_rule(F.col("host"), F.col("path"), rules)
    )
    hosts = scratch.keep(
        judged.where("host <> ''").groupBy("host").agg(
            F.count(F.lit(1)).alias("pages"),
            F.count_if(F.col("best.verdict") == ALLOW).alias("allowed"),
            F.count_if(F.col("best.verdict") == BLOCK).alias("blocked"),
        ),
        "hosts",
    )
    linked = (
        pages.select(host.alias("src"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))).alias("dst"))
        .select("src", F.translate("dst", _UPPER, _LOWER).alias("dst"))
        .where("src <> '' and src <> dst")
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    labels = F.split("host", r"\.")
    up = (
        hosts.select("host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))).alias("src"))
        .select("src", F.expr("substring(src, instr(src, '.') + 1)").alias("dst"))
        .where("src <> dst and instr(dst, '.') > 0")
        .distinct()
    )
    kin = up.unionByName(up.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).withColumn("n", F.lit(1).cast("bigint"))
    edges = scratch.keep(linked.unionByName(kin).groupBy("src", "dst").agg(F.sum("n").alias("n")), "edges")

    def shares(e: DataFrame) -> DataFrame:
        sums = e.groupBy("src").agg(F.sum("n").alias("total"))
        return e.join(sums, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share"))

    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    mass = hosts.agg(F.sum(F.col("allowed") / F.col("pages")).alias("a"), F.sum(F.col("blocked") / F.col("pages")).alias("b")).first()
    seed = lambda column, total: hosts.where(F.col(column) > 0).select("host", (F.col(column) / F.col("pages") / (total or 1.0)).alias("seed"))
    trust = _spread(scratch, "trust", scratch.keep(shares(edges), "forward"), seed("allowed", mass.a))
    distrust = _spread(scratch, "distrust", scratch.keep(shares(back), "backward"), seed("blocked", mass.b))
    bad = (
        distrust.withColumnRenamed("score", "distrust")
        .join(trust.withColumnRenamed("score", "trust"), "host", "left")
        .where("distrust > coalesce(trust, 0)")
        .where(F.col("distrust") * (mass.b or 1.0) >= LEAST_BLOCKED * (1 - DAMPING))
        .select("host", F.lit(True).alias("distrusted"))
    )
    return judged.join(bad, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(F.col("distrusted"), BLOCK).otherwise(ALLOW)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every url of ``pages``."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
