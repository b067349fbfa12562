"""Line, string and document deduplication against brute force over small documents."""

import hashlib
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lantern.llm import near_duplicates, repeated_strings
from lantern.llm.line_dedup import drop_repeated_lines, words_apart
from lantern.llm.near_duplicates import near_duplicate_groups
from lantern.llm.repeated_strings import find_repeated_strings
from lantern.llm.suffixes import suffix_array
from lantern.llm.words import text_bytes

SCHEMA = "doc_id bigint, text string, removed string, n_lines string, component string, block int"


def documents() -> list[tuple]:
    """Made-up texts: copies, near copies in a chain, shared passages, one long text, nulls, empty and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randrange(2, 7)))
    base = [[word() for _ in range(60)] for _ in range(4)]
    texts: list[str | None] = [None, "", " \n\t", "Word", "word", "a\0b " * 30, "x" * 400, "x" * 399 + "y"]
    for k in range(60):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = word()
        texts.append(" ".join(words[:20]) + "\n" + " ".join(words[20:40]) + ("!" if k % 5 == 0 else "") + "\n" + " ".join(words[40:]))
    texts += [texts[10]] * 12 + [" ".join(word() for _ in range(5000)) + texts[12]]
    return [(3 * i + 1, t, "r", "n", "c", 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def groups_by_hand(size: int) -> dict[int, int]:
    sets = {}
    for i, text, *_ in documents():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    of = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and of[a] != of[b]:
                low, high = sorted((of[a], of[b]))
                of = {i: low if c == high else c for i, c in of.items()}
    return of


@pytest.mark.parametrize("block", [10**6, 500])
def test_near_duplicates_match_all_pairs(docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    found = near_duplicate_groups(docs, shingle_words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_hand(4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_repeated_strings_match_a_set_of_all_strings(docs, monkeypatch):
    monkeypatch.setattr(repeated_strings, "BLOCK_BYTES", 8000)
    monkeypatch.setattr(repeated_strings, "SHARE_BYTES", 8000)
    found = {r.doc_id: r for r in find_repeated_strings(docs).collect()}
    seen: set[bytes] = set()
    for i, text, *_ in documents():
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, dtype=int)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k : k + 50] = 1
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), gone.sum(), (np.diff(gone, prepend=0) == 1).sum())
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_suffix_array_matches_sorting():
    rng = random.Random(1)
    for _ in range(200):
        text = bytes(rng.choice(b"aab") for _ in range(rng.randrange(40))) + b"a\0"
        order, _ = suffix_array(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def apart(a: list, b: list) -> int:
    """Edit distance of two lists."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def changed(rng: random.Random, words: list, times: int) -> list:
    words = list(words)
    for _ in range(times):
        at, kind = rng.randrange(len(words) + 1), rng.randrange(3)
        words[at : at + (kind > 0)] = [] if kind == 1 else [rng.choice("abcde")]
    return words


def test_word_distance_matches_the_whole_table(spark):
    rng = random.Random(4)
    pairs = []
    for _ in range(1500):
        a = [rng.choice("abcde"[: rng.randrange(1, 6)]) for _ in range(rng.randrange(70))]
        b = changed(rng, a, rng.randrange(5))
        pairs.append((a, b, min(apart(a, b), 3)))
    frame = spark.createDataFrame(pairs, "a array<string>, b array<string>, d int")
    assert frame.where(F.least(F.lit(3), words_apart(F.col("a"), F.col("b"))) != F.col("d")).count() == 0


def test_lines_match_comparison_with_all_earlier_lines(spark):
    """Made-up lines of few different words, in families of up to four changes, around the lengths where the allowed edits change."""
    rng = random.Random(6)
    lines = []
    for n in (1, 6, 7, 8, 9, 15, 30, 31, 32, 33, 34, 60):
        for _ in range(4):
            line = [rng.choice("abcde") + str(rng.randrange(9)) for _ in range(n)]
            lines += [line] + [changed(rng, line, rng.randrange(1, 5)) for _ in range(7)]
    rng.shuffle(lines)
    texts = ["\n".join(" ".join(w) for w in lines[k : k + 3]) for k in range(0, len(lines), 3)]
    docs = [(5 * i - 40, t, "r") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string, removed string")).collect()}
    earlier: list[str] = []
    for i, text, _ in docs:
        kept = []
        for line in text.split("\n"):
            words = line.split(" ")
            known = line in earlier and any(c.isalnum() for c in line)
            for other in map(lambda o: o.split(" "), earlier):
                shorter = min(len(words), len(other))
                known |= shorter >= 8 and abs(len(words) - len(other)) < 3 and apart(words, other) <= (1 if shorter < 32 else 2)
            kept += [] if known else [line]
            earlier.append(line)
        assert found[i].text == ("\n".join(kept) if any(c.isalnum() for line in kept for c in line) else ""), i
        assert found[i].removed == "r"


def test_a_changed_word_in_a_long_line_is_a_repeat(spark):
    # Made-up lines.
    words = [f"word{k * k}" for k in range(40)]
    changed = [" ".join(words[:k] + ["different"] + words[k + 1 :]) for k in range(40)]
    two = " ".join(["different", *words[1:-1], "different"])
    other = " ".join(words[:20] + [f"new{k}" for k in range(20)])
    texts = [" ".join(words), *changed, two, other, "the cat sat on the warm mat by the door", "the cat sat on the warm rug by the door"]
    found = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [r.text for r in sorted(found, key=lambda r: r.doc_id) if r.text] == [texts[0], other, texts[-2]]


def test_a_copied_document_leaves_no_short_lines(spark):
    # Made-up texts.
    text = "Heading\n\nA first line that is long enough to be compared.\n* \nThe end."
    fresh = "Another\n\nSome quite different words stand in this line here.\n* \n"
    docs = [(1, text), (2, text), (3, fresh + "The end."), (4, "The end."), (5, "\n*"), (6, None)]
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert found == {1: (text, 5, 0), 2: ("", 5, 5), 3: (fresh[:-1], 5, 1), 4: ("", 1, 1), 5: ("\n*", 2, 0), 6: (None, 0, 0)}


def test_empty_tables(docs):
    none = docs.where("false")
    assert near_duplicate_groups(none).collect() == find_repeated_strings(none).collect() == drop_repeated_lines(none).collect() == []


def test_texts_of_a_block_are_hashed_a_few_at_a_time(monkeypatch):
    taken = []
    monkeypatch.setattr(near_duplicates, "text_bytes", lambda texts: taken.append(len(texts)) or text_bytes(texts))
    rows = pd.DataFrame({"doc_id": range(1000), "text": [f"one two three four five six {i // 2}" for i in range(1000)]})
    links = near_duplicates._block_links(7, 80)(rows)
    assert sum(taken) == 1000 and max(taken) <= 100
    assert sorted(zip(links["src"], links["dst"], strict=True)) == [(i + 1, i) for i in range(0, 1000, 2)]
