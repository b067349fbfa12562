"""The approximate queries against exact answers, within their stated error bounds."""

import bisect
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lantern.operators.similarity import minhash_pairs
from lantern.plans import funnel_reports, recommend
from lantern.plans.catalog import build_catalog
from lantern.sources.tables import Tables


def test_cohort_patient_estimates(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    exact = {r.cohort: r.patients for r in funnel_reports.cohort_sizes(spark, root).collect()}
    est = {r.cohort: r.patients_est for r in funnel_reports.approx_cohort_patients(spark, root).collect()}
    assert set(est) == set(exact)
    for cohort, n in exact.items():
        allowed = 5 if n < 100 else 0.05 * n
        assert abs(est[cohort] - n) <= allowed, cohort


def test_quantiles_are_values_near_target_rank(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = {r.feed: r for r in funnel_reports.approx_quantity_quantiles(spark, root).collect()}
    claims = Tables(spark, root).claims
    for feed, row in got.items():
        for measure in ("quantity", "days_supply"):
            values = sorted(
                r[0] for r in claims.where((F.col("feed") == feed) & F.col(measure).isNotNull())
                .select(F.col(measure).cast("double")).collect()
            )
            n = len(values)
            for q in (0.5, 0.9, 0.99):
                v = row[f"{measure}_p{int(round(q * 100))}"]
                lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
                assert lo < hi, (feed, measure, q)
                target = q * n
                assert lo - 0.01 * n <= target <= hi + 0.01 * n, (feed, measure, q)


def test_top_codes_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    claims = Tables(spark, root).claims.where(F.col("code").isNotNull())
    exact = {}
    for r in claims.groupBy("feed", "code").count().collect():
        exact.setdefault(r.feed, {})[r.code] = r["count"]
    got = funnel_reports.approx_top_codes(spark, root).collect()
    by_feed = {}
    for r in got:
        by_feed.setdefault(r.feed, []).append(r)
    for feed, counts in exact.items():
        rows = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        twentieth = ranked[min(19, len(ranked) - 1)]
        returned = {r.code for r in by_feed[feed]}
        for code, c in counts.items():
            if c > twentieth + 0.002 * rows:
                assert code in returned
        for r in by_feed[feed]:
            assert abs(r.lines_est - counts[r.code]) <= 0.001 * rows
        assert [r.rank for r in sorted(by_feed[feed], key=lambda r: r.rank)] == list(range(1, len(by_feed[feed]) + 1))


def test_similar_pairs_are_exact_and_nearly_complete(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    catalog = build_catalog(spark, root)
    films = {r[0]: set(r[1]) for r in catalog.select("movie_title", recommend.film_tokens(catalog)).collect()}
    holders, exact = defaultdict(list), {}
    for title in sorted(films):
        for other, shared in Counter(o for t in films[title] for o in holders[t]).items():
            exact[other, title] = shared / len(films[title] | films[other])
        for t in films[title]:
            holders[t].append(title)
    got = recommend.approx_similar_pairs(spark, root).collect()
    found = {(r.title_a, r.title_b): r.jaccard for r in got}
    assert len(found) == len(got)
    assert all(abs(exact[pair] - j) < 1e-12 for pair, j in found.items())
    close = [pair for pair, j in exact.items() if j >= 0.6]
    assert close and sum(pair in found for pair in close) >= 0.9 * len(close)


def test_items_with_equal_tokens_are_all_paired(spark):
    rows = [(f"x{i}", ["a", "b", "c", "d"][:: 1 if i % 2 else -1]) for i in range(6)] + [("e", ["a", "b", "c", "d", "d", "f"]), ("f", ["z"]), ("g", [])]
    found = minhash_pairs(spark.createDataFrame(rows, "name string, toks array<string>"), "name", "toks", 0.4, bands=60, rows_per_band=1).collect()
    equal = {(f"x{i}", f"x{j}"): 1.0 for i in range(6) for j in range(i + 1, 6)}
    assert {(r.a, r.b): r.jaccard for r in found} == equal | {("e", f"x{i}"): 0.8 for i in range(6)}
    assert len(found) == 21


def test_similar_pairs_are_checked_where_they_meet(spark):
    rows = [(f"f{i:02}", ["a", "b", "c", f"t{i // 2}"]) for i in range(20)]
    found = minhash_pairs(spark.createDataFrame(rows, "name string, toks array<string>"), "name", "toks", 0.4, bands=60, rows_per_band=1)
    # Every pair once, copies included, and no table of candidate pairs is shuffled to make them distinct.
    assert {(r.a, r.b): r.jaccard for r in found.collect()} == {(a, b): 1.0 if s == t else 0.6 for a, s in rows for b, t in rows if a < b}
    assert found.count() == 190
    assert "keys=[fa" not in found._jdf.queryExecution().executedPlan().toString()
