"""The whole way from raw documents to packed sequences, over made-up texts."""

import random

import corpus_pipeline


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(12)) for _ in range(words // 12))


def test_copies_and_benchmark_items_are_gone(spark, tmp_path):
    clean = {i: f"clean{i} " + prose(i) for i in range(1, 30)}
    item = prose(99, 24).replace("\n", " ") + "? " + prose(98, 12)
    words = clean[7].split(" ")
    near = " ".join("changed" if k % 45 == 20 else w for k, w in enumerate(words))
    planted = {50: clean[5], 51: near, 52: "leak52 " + prose(52, 24) + " " + item, 53: None, 54: "", 55: "12 34 !?", 56: "\n\n"}
    rows = [(i, t, None if i % 7 == 0 else "en", "web", len(t or ""), i) for i, t in (clean | planted).items()]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, score bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    text = "".join(r.text for r in found)
    assert {p.doc_id for r in found for p in r.pieces} == set(clean)
    assert all(text.count(f"clean{i} ") == 1 for i in clean) and "leak52" not in text and "changed" not in text


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
