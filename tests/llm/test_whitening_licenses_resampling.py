"""Whitening, licence detection and resampling against brute-force versions over small made-up rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from lantern.llm import resampling
from lantern.llm.license_rules import PHRASES
from lantern.llm.licenses import document_licenses, find_licenses
from lantern.llm.resampling import resample
from lantern.llm.whitening import embedding_components, whiten

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("dims", [5, 48])
def test_whitening_matches_a_full_eigendecomposition(spark, dims):
    rng = np.random.default_rng(dims)
    x = (rng.standard_normal((300, dims)) * np.linspace(90, 20, dims)).astype(int) + 1000
    x[5] = x[6]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(900, None, 1), (901, [], 1), (902, [1, None] + [0] * (dims - 2), 1), (903, [1], 1)]
    found = whiten(spark.createDataFrame(rows, "vec_id bigint, x array<bigint>, component int")).toPandas()
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    m = min(8, dims)
    want = (centred @ directions)[:, ::-1][:, :m] / np.sqrt(values[::-1][:m])
    wide = found.pivot(index="vec_id", columns="component", values="whitened")
    assert wide.index.tolist() == list(range(300)) and wide.columns.tolist() == list(range(1, m + 1))
    assert np.abs(np.abs(wide.to_numpy()) - np.abs(want)).max() < 1e-8
    assert np.allclose(np.cov(wide.to_numpy().T, bias=True), np.eye(m), atol=1e-9)
    first = found[found.component == 1].set_index("vec_id").sort_index()
    assert (first.deviation == ((n * x - sums) ** 2).sum(1)).all() and (found.n == n).all()
    assert np.allclose(found.groupby("component").explained.first(), values[::-1][:m] / values.sum())
    assert found.identity_error.max() < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id bigint, x array<bigint>"
    for rows in ([], [(1, None)], [(1, [4, 5])], [(1, [4, 5]), (2, [4, 5])]):
        assert whiten(spark.createDataFrame(rows, schema)).collect() == []
    # All variance lies along one direction, so there is one component.
    line = whiten(spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(9)], schema)).collect()
    assert len(line) == 9 and all(r.component == 1 and abs(r.explained - 1) < 1e-9 for r in line)
    huge = whiten(spark.createDataFrame([(1, [2**40, 0]), (2, [-(2**40), 0])], schema)).collect()
    assert [r.deviation for r in huge] == [None, None] and sorted(round(r.whitened, 9) for r in huge) == [-1, 1]


def test_embeddings_with_odd_entries(spark, tmp_path):
    rows = [(i, [math.sin(i * k) for k in range(1, 4)]) for i in range(40)]
    rows += [(50, [float("nan"), 0.0, 0.0]), (51, [float("inf"), 0.0, 0.0]), (52, [None, 0.0, 0.0]), (53, None)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = embedding_components(spark, str(tmp_path))
    assert {r.vec_id for r in found.collect()} == set(range(40)) and found.count() == 120


# Invented texts that name licences in many ways.
LICENSED = [
    None, "", " \n", "plain words only", "MIT License", "the mit-license and CC BY, cc_by CC  BY", "Café GNU General Public License, version 3 or later.",
    "SPDX-License-Identifier: Apache-2.0", "Licensed under the Apache License, Version 2.0", "cc by-nc 4.0", "admit license", "é" * 50 + " mit license",
    "word " * 30000 + "GNU\tGeneral\nPublic License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
]


def test_licenses_match_phrases_found_word_by_word(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(LICENSED)] + [(4, LICENSED[4], "x", 0)], "doc_id bigint, text string, labels string, kind int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = document_licenses(spark, str(tmp_path)).collect()
    assert len(found) == len(LICENSED) + 1
    for r in found:
        words = WORDS.findall(lowered(LICENSED[r.doc_id]))
        hits = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in hits]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(hits), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in hits}))
        assert {label for _, label in hits} <= set(r.labels.split(",")) and (r.score > 0) == bool(r.labels) and r.score <= 1
    labels = {r.doc_id: r.labels for r in found}
    assert [labels[i] for i in (3, 4, 6, 7, 8, 9, 10, 13)] == ["", "mit", "gpl,gpl-3.0-or-later", "apache-2.0", "apache,apache-2.0", "cc-by,cc-by-nc-4.0", "", "isc"]
    assert find_licenses(docs.where("false")).collect() == []


def test_contained_detections_are_suppressed(spark):
    text = "SPDX-License-Identifier: GPL-2.0-or-later. Released under the BSD 3-Clause License and the GNU Lesser General Public License v2.1"
    (row,) = find_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).collect()
    assert [(d.label, d.start, d.end) for d in row.detections] == [("gpl-2.0-or-later", 0, 8), ("bsd-3-clause", 11, 15), ("lgpl-2.1", 17, 24)]


def resampled_by_hand(docs, target, percent=25):
    def features(text):
        w = WORDS.findall(lowered(text))
        return len(w), w + [f"{a} {b}" for a, b in zip(w, w[1:])]

    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    s, t = (Counter(bucket(f) for text in texts for f in features(text)[1]) for texts in (docs.values(), target))
    out, long_enough = {}, []
    for i, text in docs.items():
        n, own = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in map(bucket, own)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        long_enough += [i] if n >= 20 else []
    for rank, i in enumerate(sorted(long_enough, key=lambda i: (-out[i][2], i))[: percent * len(long_enough) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


def test_long_texts_are_split_in_pieces(monkeypatch):
    split = Split(Regex(resampling.SEPARATORS + "+"), "removed")
    text = "Some words, ΓΑΜΜΑ and_more " * 9
    whole = resampling.feature_buckets(text, split, 3, 10000)
    monkeypatch.setattr(resampling, "PIECE", 7)
    assert len(list(resampling.pieces(text))) > 9
    cut = resampling.feature_buckets(text, split, 3, 10000)
    assert whole[0] == cut[0] == 45 and whole[1].tolist() == cut[1].tolist() and len(cut[1]) == 45 + 44 + 43


def test_resampling_matches_a_count_by_hand(spark):
    rng = np.random.default_rng(1)
    vocabulary = ["Alpha", "beta", "ΓΑΜΜΑ", "d3lta", "x", "ünder_score", "e-f"]
    docs = {i: " ".join(rng.choice(vocabulary, rng.integers(0, 60))) for i in range(120)}
    docs |= {200: None, 201: "", 202: "...", 203: docs[7], 204: "İ beta " * 4000}
    target = ["beta beta alpha", None, "", "γαμμα ΓΑΜΜΑ e f"]
    frame = spark.createDataFrame([(i, t, 0.5, 1) for i, t in docs.items()], "doc_id bigint, text string, score double, rank int")
    found = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == resampled_by_hand(docs, target)


def test_resampling_of_nothing(spark):
    docs, empty = spark.createDataFrame([(1, "a " * 20), (2, None)], "doc_id bigint, text string"), spark.createDataFrame([], "doc_id bigint, text string")
    assert resample(empty, docs).collect() == []
    assert {r.doc_id: r["rank"] for r in resample(docs, empty, percent=100).collect()} == {1: 1, 2: None}
