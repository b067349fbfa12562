"""Packing, contamination, personal data, languages, quality, urls and search on small made-up rows."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lantern.llm import contamination
from lantern.llm.contamination import contaminated_documents
from lantern.llm.language import identify_language
from lantern.llm.nearest import nearest_by_product
from lantern.llm.packing import best_fit, pack_texts
from lantern.llm.personal_data import _learn, find_personal_data, luhn
from lantern.llm.quality import score_quality
from lantern.llm.url_trust import judge_urls


def test_packing_is_an_exact_round_trip(spark):
    texts = [None, "", "é" * 3001, "a", "b" * 64, "c" * 65] + ["word " * k for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("pieces", F.lit(1))
    back = defaultdict(list)
    for r in pack_texts(docs, (16, 64, 128)).collect():
        data, at = r.text.encode(), 0
        assert r.capacity == min(c for c in (16, 64, 128) if c >= r.n_bytes) and r.n_bytes == len(data)
        for p in r.pieces:
            back[p.doc_id].append((p.start, data[at : at + p.end - p.start]))
            at += p.end - p.start
    assert all((t or "").encode() == b"".join(x for _, x in sorted(back[i])) for i, t in enumerate(texts))
    assert pack_texts(docs.where("false")).collect() == []


def test_permitted_lengths_compete():
    # Half of the pieces only fit the largest length; the others are cheaper in short sequences, which they fill.
    sizes = [7000] * 5 + [1000] * 20 + [1500, 500] * 4
    packed = best_fit(sizes, (2000, 4000, 8000))
    assert sorted(i for _, s in packed for i in s) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in s) <= c for c, s in packed)
    assert Counter(c for c, _ in packed) == {8000: 5, 2000: 12}
    # Without a price on length, few long sequences cost least.
    assert Counter(c for c, _ in best_fit([1000] * 16, (2000, 4000, 8000), lambda c: c + 64)) == {8000: 2}
    # A short length that would stay half empty loses to a longer one that fills up.
    assert [c for c, _ in best_fit([1200] * 3, (2000, 3600))] == [3600]
    assert best_fit([], (8,)) == []


def test_packing_costs_little_more_than_the_least_possible():
    rng = random.Random(5)
    lengths = (8, 16, 24)

    def cost(length: int) -> float:
        return 2 + length + length * length / 64

    def least(sizes: tuple[int, ...]) -> float:
        """The best of all ways to share out the pieces."""
        if not sizes:
            return 0.0
        first, rest = sizes[0], range(1, len(sizes))
        return min(
            cost(next(c for c in lengths if c >= used)) + least(tuple(sizes[i] for i in rest if i not in chosen))
            for n in range(len(sizes))
            for chosen in itertools.combinations(rest, n)
            if (used := first + sum(sizes[i] for i in chosen)) <= lengths[-1]
        )

    paid = best = 0.0
    for _ in range(40):
        sizes = tuple(rng.randint(1, 24) for _ in range(6))
        paid += sum(cost(c) for c, _ in best_fit(sizes, lengths, cost))
        best += least(sizes)
    assert best <= paid <= 1.05 * best, paid / best


def test_contamination_finds_planted_items_only(spark):
    item = "Which river flows through the old town of the north and meets the sea? It is the long river Alda."
    filler = "some plain words about the river and the town and the sea of the north " * 30
    docs = [(1, filler + item + filler), (2, filler), (3, None), (4, ""), (5, item.upper()), (6, item[:40]), (7, item.replace("\x20", "\n"))]
    items = [(9, item), (9, item), (8, None), (7, ""), (None, item)]
    found = contaminated_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("item_id", F.lit(0)), spark.createDataFrame(items, "item_id bigint, text string")
    ).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 9), (5, 9), (7, 9)]


def test_contamination_needs_the_answer_and_ignores_the_index_size(spark, monkeypatch):
    # Made-up questions; even documents give another answer.
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 5))
    asked = [" ".join(word() for _ in range(20)) + "?" for _ in range(30)]
    answers = [" ".join(word() for _ in range(1 + k % 7)) for k in range(30)]
    docs = [(k, f"{word()} {word()} {asked[k]} {answers[k] if k % 2 else answers[k - 1]} {word()}") for k in range(30)]
    docs += [(100, asked[3]), (101, " ".join(word() for _ in range(20000)) + " " + asked[5] + "\n" + answers[5])]
    frames = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame([(k, f"{q} {a}") for k, (q, a) in enumerate(zip(asked, answers))], "item_id bigint, text string")
    found = []
    for size in (4096, 7):
        monkeypatch.setattr(contamination, "INDEX_ITEMS", size)
        found.append({(r.doc_id, r.item_id, round(r.overlap, 9), round(r.score, 6)) for r in contaminated_documents(*frames).collect()})
    assert {f[:2] for f in found[0]} == {(k, k) for k in range(1, 30, 2)} | {(101, 5)}
    assert found[0] == found[1]


def test_fixed_patterns_match_their_expressions(spark):
    # Invented addresses, numbers and keys.
    texts = [
        None, "", "a@b.c@d.e x@@y.z a.b+c@mail-1.example.com. @x.y q@nodot", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.004 1.2.3",
        "4111 1111 1111 1111, 4111-1111-1111-1112 0000000000000000000000", "+1 (555) 010-9999) +12 +1234567890123456 ++49 30 1234567-",
        "7" * 5000, "x" * 5000 + "@", "é 10.0.0.1é a@b.co",
    ]
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t, d: all(int(p) < 256 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t, d: 12 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t, d: 9 <= len(d) <= 15),
    }
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    for i, text in enumerate(texts):
        spans = sorted(
            (m.start(), n, f"{kind}:{m.start()}:{m.end()}")
            for n, (kind, (pattern, good)) in enumerate(checks.items())
            for m in (re.finditer(pattern, text) if text and len(text) < 5000 else [])
            if good(m[0], re.sub("[^0-9]", "", m[0]))
        )
        assert found[i].base_sha256 == hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest(), text
        assert {s for *_, s in spans} <= set(found[i].spans.split(",")) | {""}


def test_named_secrets_are_reported(spark):
    # Invented keys among plain words and numbers.
    lines = ['token = "{}"', "api_key: '{}'", '"password": "{}"', "secret={}"]
    texts = [f"Some words on page {k} of {k * 7}, item no. a{k}b{k}c{k}. " + lines[k % 4].format(hashlib.md5(str(k).encode()).hexdigest()) + " and more" for k in range(80)]
    texts += [f"Mail k{k}@example.com about part x{k}-{k * 31}-b today" for k in range(80)]
    for some in (texts, texts[:1]):
        found = find_personal_data(spark.createDataFrame(list(enumerate(some)), "doc_id bigint, text string")).collect()
        for r in found:
            if r.doc_id < 80:
                at = some[r.doc_id].index(hashlib.md5(str(r.doc_id).encode()).hexdigest())
                spans = [s.split(":") for s in r.spans.split(",") if s]
                assert any(kind == "secret" and int(a) <= at and at + 32 <= int(b) for kind, a, b in spans), some[r.doc_id]


def test_rewritten_personal_data_is_learned_from_plain_forms(spark):
    # Invented people, numbers and addresses. Most texts hold the plain forms, some only forms that no fixed pattern meets.
    rng = random.Random(3)

    def digits(n: int) -> str:
        return "".join(rng.choice("123456789") for _ in range(n))

    def number() -> str:
        return rng.choice([f"in 20{digits(2)}-0{digits(1)}-1{digits(1)}", f"version {digits(1)}.{digits(2)}.{digits(1)}", f"order {digits(8)}", f"about {digits(2)},{digits(3)},{digits(3)} people"])

    def address(at: str, dot: str) -> str:
        name, host = rng.choice(["ann.gray", "hill", "bo_lee", "k", "maria"]), rng.choice(["mail", "post", "web-", "news"])
        return f"{name}{digits(rng.randint(1, 3))}{at}{host}{digits(1)}{dot}example{dot}{rng.choice(['com', 'org', 'info'])}"

    plain = [f"Write to {address('@', '.')} or call +49 {digits(3)} {digits(7)}, {number()}, then {number()}." for _ in range(1200)]
    spelt = [f"Write to {address(*rng.choice([(' [at] ', ' [dot] '), ('[at]', '[dot]'), (' at ', ' dot ')]))} soon, {number()}" for _ in range(60)]
    clean = [f"They met at noon {number()} and saw {number()} at home. Nothing else" for _ in range(200)]
    texts = plain + spelt + clean
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    spans = {r.doc_id: [s.split(":") for s in r.spans.split(",") if s] for r in rows}
    caught = [any(int(a) <= 9 and int(b) >= texts[i].index(" soon") for _, a, b in spans[i]) for i in range(1200, 1260)]
    assert sum(caught) >= 54
    assert sum(bool(spans[i]) for i in range(1260, 1460)) <= 4


def test_thresholds_count_every_proposal(spark):
    # Made-up proposals: only few of very many are rewritten matches, and each kind needs them to get a threshold.
    rows = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("start"), F.lit(9).alias("end"), (F.col("id") % 3 + 4).cast("int").alias("kind")
    )
    features = lambda x: array_to_vector(F.array(F.lit(x), F.col("kind").cast("double")))
    found = rows.withColumn("known", F.lit(False)).withColumn("features", features(0.0))
    taught = rows.where("doc_id < 60").withColumn("features", features(1.0))
    model, thresholds = _learn(found, taught)
    assert set(thresholds) == {4, 5, 6} and all(0.5 <= t < 1 for t in thresholds.values())
    learned_from = model.trees[0]._call_java("rootNode").impurityStats().count()
    held_out = F.pmod(F.xxhash64("end", "doc_id"), F.lit(4)) == 0
    assert learned_from == found.where(~held_out).count() + taught.where(~held_out).count()


def test_many_addresses_and_a_long_token_in_one_text(spark):
    # Invented addresses and a made-up key that is longer than what the features read.
    key = "a1B2" * 500
    texts = ["x@y.example " * 20_000, f'token = "{key}" end', "7" * 300_000, "a" * 300_000 + "1"]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert found[0].n_email == 20_000
    assert any(int(b) - int(a) >= len(key) for _, a, b in (s.split(":") for s in found[1].spans.split(",") if s))


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "", None), (-3, "12 !?", "fr")], "doc_id bigint, text string, lang string")
    found = identify_language(docs.union(odd), F.col("doc_id") % 4 != 2).toPandas().set_index("doc_id")
    assert found.loc[[-1, -2, -3], "lang_pred"].tolist() == ["und"] * 3
    held = found[(found.index % 4 == 2) & (found.index >= 0) & found.lang.notna()]
    assert (held.lang == held.lang_pred).mean() > 0.95
    assert found.score.between(0, 1).all()
    assert {r.lang_pred for r in identify_language(odd, F.lit(False)).collect()} == {"und"}


def test_quality_of_unseen_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("documents", "labels"))
    found = score_quality(docs, labels.where("doc_id % 5 <> 0")).toPandas()
    unseen = found.merge(labels.where("doc_id % 5 = 0 and toxic = 0").toPandas(), on="doc_id")
    assert len(found) == docs.count() and (unseen.kept == (unseen.quality == 1)).mean() > 0.9
    assert {r.score for r in score_quality(docs, labels.where("false")).collect()} == {0.5}


def test_url_rules_and_distrust(spark):
    urls = [
        "https://WWW.Example.com/en/a?x#y", "http://example.com/en/", "http://a.example.com/de", "x", None, "http://b.net/es/1", "http://b.net/de/1",
        "http://friend.org/1", "http://other.org", "a://b.net?c/es/",
    ]
    html = {7: '<a href="http://b.net/x">b</a>', 8: None}
    pages = spark.createDataFrame([(i, u, html.get(i, "<p>")) for i, u in enumerate(urls)], "page_id bigint, url string, html string").withColumn("host", F.lit("h"))
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages).collect()}
    assert found[0] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert found[1] == ("example.com", "/en/", "example.com/en/", "block")
    assert found[2] == ("a.example.com", "/de", "com/", "allow")
    assert found[3] == found[4] == ("", "", None, "allow")
    assert found[5][2:] == ("net/es/", "block") and found[6][2:] == (None, "block")
    assert found[7][2:] == (None, "block") and found[8] == ("other.org", "", None, "allow")
    assert found[9][:2] == ("b.net", "")


def test_few_blocked_pages_do_not_condemn_a_large_host(spark):
    rows = [(i, f"http://large.net/{'es' if i == 0 else 'de'}/{i}", None) for i in range(200)] + [(200 + i, f"http://bad.net/{'de' if i == 0 else 'es'}/{i}", None) for i in range(9)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.verdict for r in judge_urls(pages).collect()}
    assert [i for i, v in found.items() if v == "allow"] and {i for i, v in found.items() if v == "block"} == {0, *range(200, 209)}
    assert judge_urls(pages.where("false")).collect() == []


def test_nearest_matches_a_full_scan(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(-3, 4, 6) / 4).tolist()) for i in range(300)]
    rows += [(300, None), (350, [1.0, None]), (400, [float("nan")] * 6), (450, []), (500, rows[7][1])]
    found = nearest_by_product(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("cell", F.lit(1)), F.col("vec_id") % 50 == 0)
    good = {i: np.floor(256 * np.array((v + [0.0] * 6)[:6])) for i, v in rows if v is not None and None not in v and not np.isnan(v).any()}
    want = set()
    for q in good:
        if q % 50 == 0:
            best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:5]
            want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want
