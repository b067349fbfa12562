"""Personal data in texts: fixed patterns, and further spans that boosted trees pick from overlapping proposals.

Mail addresses, IP addresses, card numbers and phone numbers that meet their
fixed pattern and check are always reported, as are secrets of a known form or
name. Beside them, generators with high recall propose any token that holds a digit
or an @ sign, any group of digits and any mail address that is spelt out.
Gradient-boosted trees judge a proposal by its format and its context. They learn
from all texts: positive examples are the known matches, rewritten into forms
that the fixed patterns miss (``name [at] host [dot] org``, a phone number without
its plus sign), and negative ones the proposals that the texts themselves hold. On
held-out examples each kind gets the lowest threshold that reaches the wanted precision;
texts may hold disguised data themselves, so proposals that a few shallow trees can't
tell from the positive examples are left out first.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.sources.scratch import Scratch

KINDS = ("email", "ip", "card", "phone", "secret", "number", "address")
# A quarter of all proposals sets the thresholds: the share that must be right, and the steps of probability in which it is counted.
PRECISION = 0.98
STEPS = 10_000
# A proposal that looks so much like the rewritten matches to a few shallow trees is no negative example.
LOOKALIKE = 0.8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# IP addresses and card numbers lie within such a run, which starts at their first digit or before.
_NUMERIC = re.compile(r"[0-9][0-9\x20.-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_SECRET_NAME = re.compile(r"(?i)(?:passw(?:or)?d|pwd|secret|token|api[_-]?key)(?:\W{0,3}|\W{1,3}\w{1,3}\W{1,3})$")
# A name to which a value is given, up to where the value or its quotation mark starts.
_GIVEN = re.compile(r"(?i)(?:passw(?:or)?d|pwd|secret|token|api[_-]?key)[\"']?\s{0,4}[=:]\s{0,4}[\"']?$")
_SECRET = re.compile(r"AKIA[0-9A-Z]{16}|(?i:passw(?:or)?d|pwd|secret|token|api[_-]?key)[=:]\S{6,}")
_SPACE = re.compile(r"\s")
# An @ sign that is spelt out or set apart, and a domain whose dots may be spelt out.
_AT = re.compile(r"(?i)\s?[\[({]\s?(?:at|@)\s?[\])}]\s?|\s@\s?|@\s|\sat\s")
_SPELT_DOMAIN = re.compile(r"(?i)[a-z0-9-]++(?:(?:\s?[\[({]\s?(?:dot|\.)\s?[\])}]\s?|\sdot\s|\.)[a-z0-9-]++)+")
# How much of a span and of the text around it the features read.
_READ, _AROUND = 256, 24


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind number)`` of all matches of the fixed patterns, in order."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free, 0))
        at = text.find("@", max(at + 1, free))
    for run in _NUMERIC.finditer(text):
        low, high = run.span()
        if high - low > 6:
            found += [(m.start(), m.end(), 1) for m in _IP.finditer(text, low, high) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        if high - low > 11:
            for m in _CARD.finditer(text, low, high):
                if 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                    found.append((m.start(), m.end(), 2))
    if "+" in text:
        found += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def proposals(text: str) -> Iterator[tuple[int, int, int]]:
    """Overlapping spans that may be personal data: tokens with a digit or an @ sign, groups of digits, spelt addresses."""
    last = 0
    for run in re.finditer(r"[0-9@][0-9\x20()\[\].-]*", text):
        low, high = run.start(), run.start() + len(run[0].rstrip(" ()[].-"))
        if high - low >= 7:
            yield low, high, 5
        if low >= last:
            start = low
            while start > last and not text[start - 1].isspace():
                start -= 1
            space = _SPACE.search(text, low)
            end = last = space.start() if space else len(text)
            end -= text[end - 1] in ".,;:!?"
            if end - start >= 6:
                yield start, end, 4 if any(map(str.isalpha, text[start:end])) else 5
    for at in _AT.finditer(text):
        start, domain = at.start(), _SPELT_DOMAIN.match(text, at.end())
        if domain and (at[0].strip().lower() != "at" or "dot" in domain[0].lower()):
            while start > 0 and text[start - 1] in _LOCAL:
                start -= 1
            if start < at.start():
                yield start, domain.end(), 6


def is_secret(text: str, start: int) -> bool:
    """Whether a secret of a known form starts here, or a value whose name says that it is one."""
    return bool(_SECRET.match(text, start) or _GIVEN.search(text[max(0, start - 24) : start]))


def describe(text: str, start: int, end: int, kind: int) -> list[float]:
    """Format and context features of a span."""
    s, before = text[start : min(end, start + _READ)], text[max(0, start - _AROUND) : start]
    n, runs = len(s), re.findall(r"[0-9]+", s)
    digits, upper, lower = (sum(map(f, s)) for f in (str.isdigit, str.isupper, str.islower))
    whole = "".join(runs)
    return [
        float(end - start), digits / n, upper / n, lower / n, 1 - (digits + upper + lower) / n, float(len(whole)), len(set(s)) / n,
        float(max(map(len, runs), default=0)), float(min(map(len, runs), default=0)), float(len(runs)),
        float(s.count(".")), float("=" in s or ":" in s), float("@" in s), sum(c in "0123456789abcdefABCDEF" for c in s) / n,
        float(12 <= len(whole) <= 19 and luhn(whole)), float(len(runs) == 4 and all(len(r) < 4 and int(r) < 256 for r in runs)),
        float(bool(_SECRET_NAME.search(before))), float(bool(re.search(r"(?i)\b(?:tel|phone|call|card|mail|ip)\b", before))),
        float(bool(re.search(r"(?i)(?:version|page|no\.?|section|v)\s*$", before))), float(before[-1:].isspace() or not before), float(kind),
    ]


def disguised(found: str, kind: int, form: int) -> str:
    """A known match in one of several forms that the fixed patterns miss."""
    if kind == 0:
        name, host = found.split("@", 1)
        at, dot = ((" @ ", "."), (" at ", " dot "), ("[at]", "[dot]"), (" (at) ", "."), (" [at] ", " [dot] "))[form % 5]
        return name + at + host.replace(".", dot)
    if kind == 1:
        return found.replace(".", ("[.]", " . ", "-")[form % 3])
    digits = _digits(found)
    if kind == 2:
        return (".", "  ", " - ")[form % 3].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    if kind == 3:
        return (found[1:], "00" + found[1:], f"({digits[:3]}) {digits[3:6]}-{digits[6:]}", f"{digits[:3]}.{digits[3:6]}.{digits[6:]}")[form % 4]
    return found


def examples(text: str, start: int, end: int, kind: int) -> Iterator[tuple[int, int, int, list[float]]]:
    """What is proposed, and how it looks, where a known match is rewritten."""
    before, found = text[max(0, start - _AROUND) : start], text[start:end]
    form = zlib.crc32(found.encode())
    if kind == 4:
        given = _GIVEN.search(before)
        if not given:
            return
        before = before[: given.start()] + re.match(r"[\w-]+", given[0])[0] + (" is ", " ", " was ")[form % 3]
    new = disguised(found, kind, form)
    window = before + new + text[end : end + _AROUND]
    for a, b, proposed in proposals(window):
        if min(b, len(before) + len(new)) - max(a, len(before)) >= 0.8 * max(len(new), b - a):
            yield start, end, proposed, describe(window, a, b, proposed)


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
            text = text or ""
            fixed = fixed_spans(text)
            starts, reach = [a for a, _, _ in fixed], np.maximum.accumulate([b for _, b, _ in fixed] or [0])
            further, taught = [], [e for span in fixed for e in examples(text, *span)]
            for start, end, kind in proposals(text):
                earlier = bisect_left(starts, end)
                if not earlier or reach[earlier - 1] <= start:
                    known = is_secret(text, start)
                    further.append((start, end, kind, known, describe(text, start, end, kind)))
                    if known:
                        taught += examples(text, start, end, 4)
            rows.append((doc_id, fixed, further, taught))
        yield pd.DataFrame(rows, columns=["doc_id", "fixed", "further", "taught"])


def _joined(spans) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], s[2], s[1])))


def _report(fixed: pd.Series, further: pd.Series) -> pd.DataFrame:
    rows = []
    for base, more in zip(fixed, further, strict=True):
        base = [(s["start"], s["end"], s["kind"]) for s in base]
        # Of overlapping proposals the likelier stays, then the longer.
        taken: list[tuple[int, int, int]] = []  # in order, without overlaps
        for s in sorted([] if more is None else more, key=lambda s: (-s["p"], s["start"] - s["end"], s["start"])):
            at = bisect_left(taken, (s["end"],))
            if not at or taken[at - 1][1] <= s["start"]:
                insort(taken, (s["start"], s["end"], s["kind"]))
        counts = [sum(k == kind for _, _, k in base) for kind in range(4)]
        rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(base + taken)))
    return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])


def _thresholds(tested: DataFrame) -> dict[int, float]:
    """For each kind the lowest probability from which on held-out proposals reach ``PRECISION``, in steps of 1 / ``STEPS``.

    ``tested`` has ``kind, label, p``. It is counted in Spark, so one row per kind and step is collected.
    """
    steps = tested.groupBy("kind", F.floor(F.col("p") * STEPS).alias("step")).agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).toPandas()
    thresholds = {}
    for kind in (4, 5, 6):
        own = steps[steps["kind"] == kind].sort_values("step", ascending=False)
        good = own["step"][(own["right"].cumsum() / own["all"].cumsum() >= PRECISION).to_numpy()]
        thresholds[kind] = max(0.5, float(good.min()) / STEPS) if len(good) else 2.0
    return thresholds


def _learn(found: DataFrame, taught: DataFrame):
    """Boosted trees and a threshold for each kind, from all proposals; None if examples of either sort are lacking."""
    shown = (
        found.where("not known")
        .select("doc_id", "start", "end", "kind", "features", F.lit(0.0).alias("label"))
        .unionByName(taught.withColumn("label", F.lit(1.0)))
        .select("kind", "label", "features", (F.pmod(F.xxhash64("end", "doc_id"), F.lit(4)) == 0).alias("held_out"))
    )
    if {r.label for r in shown.where("not held_out").select("label").distinct().collect()} != {0.0, 1.0}:
        return None
    coarse = GBTClassifier(maxIter=4, maxDepth=2, stepSize=0.5, seed=1).fit(shown.where("not held_out"))
    seems = vector_to_array("probability")[1]
    clear = coarse.transform(shown).where((F.col("label") == 1) | (seems < LOOKALIKE)).select(*shown.columns)
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(clear.where("not held_out"))
    return model, _thresholds(model.transform(clear.where("held_out")).select("kind", "label", vector_to_array("probability")[1].alias("p")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document the counts of each fixed pattern, a digest of those matches and all spans.

    ``docs`` has a unique, non-null ``doc_id`` and a ``text``; other columns are ignored. The result has
    ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``. ``spans`` lists ``kind:start:end`` by
    start, in code points with the end exclusive; the digest is over the same list of fixed patterns only.
    A null text counts as empty and has no spans. Without examples to learn from there are only fixed
    patterns and secrets of a known form or name; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    scanned = scratch.keep(
        docs.select("doc_id", "text").mapInPandas(
            _scan,
            "doc_id bigint, fixed array<struct<start: int, end: int, kind: int>>, "
            "further array<struct<start: int, end: int, kind: int, known: boolean, features: array<double>>>, "
            "taught array<struct<start: int, end: int, kind: int, features: array<double>>>",
        ),
        "scanned",
    )

    def spans(column: str) -> DataFrame:
        rows = scanned.select("doc_id", F.explode(column).alias("s")).select("doc_id", "s.*")
        return rows.withColumn("features", array_to_vector("features"))

    found = spans("further")
    learned = _learn(found, spans("taught"))
    if learned is None:
        secrets = F.filter("further", lambda s: s["known"])
        judged = scanned.withColumn("further", F.transform(secrets, lambda s: F.struct(s["start"], s["end"], s["kind"], F.lit(1.0).alias("p"))))
    else:
        model, thresholds = learned
        p = vector_to_array("probability")[1]
        least = F.when(F.col("kind") == 4, thresholds[4]).when(F.col("kind") == 5, thresholds[5]).otherwise(thresholds[6])
        picked = (
            model.transform(found)
            .where(F.col("known") | (p >= least))
            .select("doc_id", F.struct("start", "end", "kind", F.when(F.col("known"), 1.0).otherwise(p).alias("p")).alias("s"))
            .groupBy("doc_id")
            .agg(F.collect_list("s").alias("further"))
        )
        judged = scanned.select("doc_id", "fixed").join(picked, "doc_id", "left")
    report = F.pandas_udf(_report, "struct<n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string>")
    return judged.select("doc_id", report("fixed", "further").alias("r")).select("doc_id", "r.*")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
