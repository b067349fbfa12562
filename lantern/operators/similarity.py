"""Set similarity between items described by token sets.

``top_k_cosine`` returns, for every item, its k most similar other items under
``|A ∩ B| / sqrt(|A| |B|)``, exactly, without comparing all pairs:

* Tokens held by at most ``rare_limit`` items are *rare*. Every pair sharing a
  rare token is a candidate; a rare token yields at most ``rare_limit^2``
  pairs, so this part is linear in the items.
* Pairs sharing only *common* tokens are found through an index keyed by
  (subset S of an item's common tokens, item size). Each key keeps only its
  k + 1 smallest item names. If B shares exactly the common tokens S with A
  and is not among the k + 1 smallest of key (S, |B|), then at least k other
  items of that key contain S, have B's size and smaller names, so each
  scores at least as high as B and outranks it: B cannot be in A's top k.
* Keys whose score bound falls below a floor already proven for the seed
  (k other items at or above some bound) are skipped. An item that shares
  only common tokens scores exactly its own key's bound, so it is never lost.
* The few items with very many common tokens skip the index: each is paired
  with all items that share a token with it.
* Candidates are scored exactly from the full token sets and ranked by score,
  then name.

``minhash_pairs`` finds pairs with high Jaccard similarity by MinHash with
banding, then checks each candidate exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lantern.operators.joins import broadcast_if_small
from lantern.operators.positions import add_row_index
from lantern.sources.scratch import Scratch

# Candidate pairs per token occurrence that the rare-token pass may spend, and
# the lowest frequency still treated as rare.
PAIR_BUDGET_PER_OCCURRENCE = 10
MIN_RARE_LIMIT = 50
# Items with more common tokens than this stay out of the subset index, which has
# 2^n keys for n tokens; they are compared with every item they share a token with.
MAX_COMMON_TOKENS = 12


def non_empty_subsets(common: Column) -> Column:
    """All non-empty subsets of a small sorted array, each as a sorted array (JVM only)."""
    n = F.size(common)
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), n).cast("int") - 1)
    return F.transform(
        masks,
        lambda m: F.filter(common, lambda _, i: m.bitwiseAND(F.pow(F.lit(2), i).cast("int")) != 0),
    )


def choose_rare_limit(token_frequencies: DataFrame) -> int:
    """Largest frequency whose rare pass stays within the pair budget.

    Tokens held by at most L items yield sum(df^2) candidate pairs; L is the
    largest frequency keeping that under ``PAIR_BUDGET_PER_OCCURRENCE`` pairs
    per token occurrence, and at least ``MIN_RARE_LIMIT``. Only the histogram of frequencies
    (one row per distinct frequency) reaches the driver.
    """
    hist = token_frequencies.groupBy("df").agg(F.count(F.lit(1)).alias("tokens")).orderBy("df").collect()
    occurrences = sum(r["df"] * r["tokens"] for r in hist)
    budget = PAIR_BUDGET_PER_OCCURRENCE * max(occurrences, 1)
    limit, mass = MIN_RARE_LIMIT, 0
    for r in hist:
        mass += r["tokens"] * r["df"] * r["df"]
        if mass > budget:
            break
        limit = max(limit, r["df"])
    return limit


def top_k_cosine(
    items: DataFrame,
    name: str,
    tokens: str,
    k: int = 10,
    rare_limit: int | None = None,
    seeds: DataFrame | None = None,
    exact_ties: bool = False,
) -> DataFrame:
    """``(seed, rank, neighbor, score)`` for every item with a positive-score neighbour.

    With ``seeds``, a frame of distinct names in its first column, only these items
    get neighbours; every item can still be one. Scores that are equal in theory may
    differ in their last digit; with ``exact_ties`` they still count as equal.

    ``items`` holds one row per item: a unique ``name`` and an array of
    ``tokens`` (duplicates are ignored). ``rare_limit`` only trades the rare
    pass against the subset index; the result is the same for any value.
    By default it is chosen from the token frequencies (:func:`choose_rare_limit`).
    """
    named = items.select(F.col(name).alias("name"), F.array_distinct(F.col(tokens)).alias("toks")).where(
        F.size("toks") > 0
    )
    # Dense integer ids in name order: cheap joins, and id order is name order for ties.
    base = add_row_index(named, [F.col("name")], "item").withColumn("n", F.size("toks"))
    names = base.select("item", "name")
    base = base.select("item", "toks", "n")
    incidence = base.select("item", F.explode("toks").alias("tok"))
    asked = None if seeds is None else names.join(broadcast_if_small(seeds.select(F.col(seeds.columns[0]).alias("name"))), "name", "left_semi").select("item")

    def of_seeds(rows: DataFrame, column: str = "item") -> DataFrame:
        return rows if asked is None else rows.join(broadcast_if_small(asked.withColumnRenamed("item", column)), column, "left_semi")

    df = incidence.groupBy("tok").agg(F.count(F.lit(1)).alias("df"))
    if rare_limit is None:
        rare_limit = choose_rare_limit(df)
    rare = df.where(F.col("df") <= rare_limit).select("tok")
    common = df.where(F.col("df") > rare_limit).select("tok")

    # Candidates through rare tokens: all pairs inside each bounded token group.
    rare_inc = incidence.join(rare, "tok")
    via_rare = (
        of_seeds(rare_inc).alias("a")
        .join(rare_inc.alias("b"), "tok")
        .where(F.col("a.item") != F.col("b.item"))
        .select(F.col("a.item").alias("seed"), F.col("b.item").alias("neighbor"))
    )

    # Candidates through common tokens: the (subset, size) index.
    common_inc = incidence.join(broadcast_if_small(common), "tok")
    common_of = common_inc.groupBy("item").agg(F.array_sort(F.collect_list("tok")).alias("common"))
    dense = common_of.where(F.size("common") > MAX_COMMON_TOKENS).select(F.col("item").alias("dense"), F.explode("common").alias("tok"))
    common_of = common_of.where(F.size("common") <= MAX_COMMON_TOKENS)
    with_dense = dense.join(common_inc, "tok").where(F.col("dense") != F.col("item"))
    via_dense = of_seeds(
        with_dense.select(F.col("dense").alias("seed"), F.col("item").alias("neighbor")).unionByName(
            with_dense.select(F.col("item").alias("seed"), F.col("dense").alias("neighbor"))
        ),
        "seed",
    )
    keyed = common_of.join(base.select("item", "n"), "item").select(
        "item", "n", F.explode(F.transform(non_empty_subsets(F.col("common")), lambda x: F.array_join(x, "\u0001"))).alias("key")
    )
    w = F.row_number().over(Window.partitionBy("key", "n").orderBy("item"))
    index = keyed.withColumn("r", w).where(F.col("r") <= k + 1).drop("r")
    sizes = keyed.groupBy("key", "n").agg(F.count(F.lit(1)).alias("members"))

    # Prune keys that cannot reach a seed's top k. For one subset S of the
    # seed's common tokens, keys (S, s) of different sizes s hold disjoint
    # items, each scoring at least bound = |S| / sqrt(|A| s). Walking them by
    # bound, the first point where k other items are covered proves a floor
    # on the seed's k-th best score; keys below the best floor are skipped.
    seed_keys = of_seeds(keyed).select(
        F.col("item").alias("seed"), F.col("n").alias("seed_n"), "key", F.size(F.split("key", "\u0001")).alias("shared")
    )
    reach = seed_keys.join(sizes, "key").select(
        "seed",
        "key",
        "n",
        (F.col("shared") / F.sqrt(F.col("seed_n") * F.col("n"))).alias("bound"),
        (F.col("members") - F.when(F.col("n") == F.col("seed_n"), 1).otherwise(0)).alias("others"),
    )
    by_bound = Window.partitionBy("seed", "key").orderBy(F.col("bound").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    floors = (
        reach.withColumn("covered", F.sum("others").over(by_bound))
        .where(F.col("covered") >= k)
        .groupBy("seed")
        .agg(F.max("bound").alias("floor"))
    )
    useful = (
        reach.join(floors, "seed", "left")
        .where(F.col("floor").isNull() | (F.col("bound") >= F.col("floor") - F.lit(1e-12)))
        .select("seed", "key", "n")
    )
    via_common = useful.join(index, ["key", "n"]).where(F.col("seed") != F.col("item")).select(
        "seed", F.col("item").alias("neighbor")
    )

    pairs = via_rare.unionByName(via_common).unionByName(via_dense).distinct()
    a = base.select(F.col("item").alias("seed"), F.col("toks").alias("ta"), F.col("n").alias("na"))
    b = base.select(F.col("item").alias("neighbor"), F.col("toks").alias("tb"), F.col("n").alias("nb"))
    shared = F.col("shared")
    scored = (
        pairs.join(a, "seed")
        .join(b, "neighbor")
        .select("seed", "neighbor", "na", "nb", F.size(F.array_intersect("ta", "tb")).alias("shared"))
        .where(shared > 0)
        .select("seed", "neighbor", (shared / F.sqrt(F.col("na") * F.col("nb"))).alias("score"), (shared * shared / F.col("nb")).alias("order"))
    )
    # For one seed, a ratio of whole numbers orders the scores exactly.
    order = F.col("order") if exact_ties else F.col("score")
    rank = F.row_number().over(Window.partitionBy("seed").orderBy(order.desc(), F.col("neighbor").asc()))
    top = scored.withColumn("rank", rank).where(F.col("rank") <= k)
    seed_names = names.select(F.col("item").alias("seed"), F.col("name").alias("seed_name"))
    neighbor_names = names.select(F.col("item").alias("neighbor"), F.col("name").alias("neighbor_name"))
    return top.join(seed_names, "seed").join(neighbor_names, "neighbor").select(
        F.col("seed_name").alias("seed"),
        F.col("rank").cast("int").alias("rank"),
        F.col("neighbor_name").alias("neighbor"),
        F.col("score").cast("double").alias("score"),
    )


def _seeded_min(tokens: Column, seed: int) -> Column:
    return F.array_min(F.transform(tokens, lambda t: F.xxhash64(t, F.lit(seed))))


def minhash_signature(tokens: Column, hashes: int) -> Column:
    """``hashes`` MinHash values of a token array, one seeded xxhash64 per position."""
    return F.array(*[_seeded_min(tokens, s) for s in range(hashes)])


def minhash_pairs(
    items: DataFrame,
    name: str,
    tokens: str,
    min_jaccard: float,
    bands: int = 20,
    rows_per_band: int = 3,
) -> DataFrame:
    """``(a, b, jaccard)`` with ``a < b`` and exact Jaccard at least ``min_jaccard``.

    Items agreeing on all ``rows_per_band`` MinHash values of any band become
    candidates; with 20 bands of 3 a pair at Jaccard 0.6 is found with
    probability about 0.99, one at 0.2 with about 0.15. Each item brings its tokens
    and its earlier buckets to the bucket, so candidates are checked where they meet,
    once each, and what is shuffled grows with the items and not with their pairs.
    Items with equal tokens are represented by one of them until the pairs are written out.
    """
    base = items.select(F.col(name).alias("item"), F.array_sort(F.array_distinct(F.col(tokens))).alias("toks")).where(
        F.size("toks") > 0
    )
    sets = base.groupBy("toks").agg(F.min("item").alias("first"), (F.count(F.lit(1)) == 1).alias("alone"))
    sig = sets.withColumn("sig", minhash_signature(F.col("toks"), bands * rows_per_band))
    buckets = F.array(
        *[
            F.xxhash64(*[F.col("sig")[b * rows_per_band + r] for r in range(rows_per_band)])
            for b in range(bands)
        ]
    )
    sets = Scratch(items.sparkSession, "minhash").keep(sig.select("first", "alone", "toks", buckets.alias("buckets")), "sets")
    banded = sets.select("first", "alone", "toks", "buckets", F.posexplode("buckets").alias("band", "bucket")).withColumn(
        "buckets", F.slice("buckets", F.lit(1), F.col("band"))
    )

    def alike(x: DataFrame, y: DataFrame, which: Column) -> DataFrame:
        met_before = F.arrays_overlap(F.zip_with("x.buckets", "y.buckets", lambda p, q: p == q), F.array(F.lit(True)))
        common, either = F.size(F.array_intersect("x.toks", "y.toks")), F.size("x.toks") + F.size("y.toks")
        # Exploded rows take far more memory than their files, so they are not broadcast.
        met = x.alias("x").join(y.alias("y").hint("merge"), ["band", "bucket"]).where(which & (F.col("x.first") < F.col("y.first")) & ~met_before)
        pairs = met.select(F.col("x.first").alias("fa"), F.col("y.first").alias("fb"), (common / (either - common)).alias("jaccard"))
        return pairs.where(F.col("jaccard") >= min_jaccard)

    alone = banded.where("alone")
    single = alike(alone, alone, F.lit(True)).select(F.col("fa").alias("a"), F.col("fb").alias("b"), "jaccard")
    # Only sets that several items have are written out item by item.
    several = alike(banded, banded, ~(F.col("x.alone") & F.col("y.alone"))).unionByName(
        sets.where("not alone").select(F.col("first").alias("fa"), F.col("first").alias("fb"), F.lit(1.0).alias("jaccard"))
    )
    members = base.join(sets.select("toks", "first"), "toks").select("item", "first")
    return single.unionByName(
        several.join(members.select(F.col("first").alias("fa"), F.col("item").alias("x")), "fa")
        .join(members.select(F.col("first").alias("fb"), F.col("item").alias("y")), "fb")
        .where((F.col("fa") != F.col("fb")) | (F.col("x") < F.col("y")))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "jaccard")
    )


__all__ = ["minhash_pairs", "top_k_cosine"]
