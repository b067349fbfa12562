"""Line deduplication: a line goes when an earlier line equals it or differs in a word or two.

This is an edit join whose letters are words. Two lines within t edits agree
exactly in at least one of t + 1 segments of the shorter one, shifted by t words
at most. Each distinct line is posted under the hashes of its own segments,
together with its length, and probes the few runs of words that could match a
segment of a line of its length or up to t less. Lines that meet are compared with
a bit-parallel edit distance that follows a narrow band around the diagonal.
Texts are read where they lie; only hashes and positions move between executors.

Everything here is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.operators.joins import broadcast_if_small
from lantern.sources.scratch import Scratch

# Lines with fewer words go only if an earlier one equals them, as one word can change all they say.
LEAST_WORDS = 8
# Lines may differ in one word, and in two from this number of words on.
LONG_LINE = 32
MOST_EDITS = 2
# Characters from which a line without letters and digits counts as a line of its own.
LEAST_CHARS = 24
_ROW = 1 << 31


def allowed_edits(n: Column) -> Column:
    """Words that may be inserted, deleted or replaced between two lines, the shorter of which has ``n`` words."""
    return F.when(n < LEAST_WORDS, 0).when(n < LONG_LINE, 1).otherwise(MOST_EDITS)


def _segment(n: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Start (from 1) and size of segment ``i`` of a line of ``n`` words; the last ones take the odd words."""
    size = F.floor(n / (edits + 1)).cast("int")
    longer = (n % (edits + 1)).cast("int")
    return 1 + i * size + F.greatest(F.lit(0), F.lit(i - edits - 1) + longer), size + (F.lit(i) >= edits + 1 - longer).cast("int")


def _keys(words: Column, n: Column, edits: int, probe: bool) -> Column:
    """Hashes of a line's own segments, or of all other runs that can equal a segment of a line with up to ``edits`` words less."""
    keys = []
    for less in range(edits + 1 if probe else 1):
        for i in range(edits + 1):
            start, size = _segment(n - less, i, edits)
            for shift in range(max(-i, less - (edits - i)), min(i, less + (edits - i)) + 1) if probe else (0,):
                if less or shift or not probe:
                    key = F.xxhash64(F.slice(words, start + shift, size), n - less, F.lit(i))
                    keys.append(F.when(allowed_edits(n - less) == edits, key) if probe else key)
    return F.array_compact(F.array(*keys)) if probe else F.array(*keys)


def own_keys(words: Column, n: Column) -> Column:
    found = F.array().cast("array<bigint>")
    for edits in range(1, MOST_EDITS + 1):
        found = F.when(allowed_edits(n) == edits, _keys(words, n, edits, False)).otherwise(found)
    return found


def probe_keys(words: Column, n: Column) -> Column:
    """Probes for shorter lines, whose own length says how many edits they allow."""
    long, middle = _keys(words, n, MOST_EDITS, True), _keys(words, n, 1, True)
    none = F.array().cast("array<bigint>")
    # With one word less than LONG_LINE, a line allows one edit less.
    return F.when(n < LEAST_WORDS, none).when(n < LONG_LINE, middle).when(n == LONG_LINE, F.concat(long, middle)).otherwise(long)


def words_apart(a: Column, b: Column) -> Column:
    """Edit distance of two arrays if it is at most ``MOST_EDITS``, else some larger number.

    The bits of a long are the rows of the distance table around the diagonal. They say where the distance
    grows (``up``) or falls (``down``) from row to row, so that a few operations give a whole column.
    """
    width, most = 2 * MOST_EDITS + 1, MOST_EDITS
    band = F.lit((1 << width) - 1).cast("bigint")
    long = lambda value: F.lit(value).cast("bigint")
    inverse = lambda bits: F.bitwise_not(bits).bitwiseAND(band)
    # For each word of b: the rows of its column where a has the same word.
    equal = F.transform(b, lambda word, j: sum((F.when(F.get(a, j - most + k) == word, long(1 << k)).otherwise(long(0)) for k in range(width)), long(0)))

    def column(state: Column, same: Column) -> Column:
        up, down = state["up"], state["down"]
        diagonal = (same.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(same).bitwiseOR(down).bitwiseAND(band)

        def following(free: Column) -> Column:  # rows reached from the one before without an edit
            rises = down.bitwiseOR(inverse(free.bitwiseOR(up)))
            lower = F.shiftright(free, 1)
            return F.struct(
                free.bitwiseAND(up).bitwiseOR(inverse(lower.bitwiseOR(rises))).alias("up"),
                lower.bitwiseAND(rises).alias("down"),
                (state["edits"] + F.when(free >= 1 << (width - 1), 0).otherwise(1)).alias("edits"),
            )

        return F.get(F.transform(F.array(diagonal), following), F.lit(0))

    start = F.struct(long(((1 << width) - 1) - ((1 << most) - 1)).alias("up"), long(0).alias("down"), F.lit(most).alias("edits"))
    # The last row followed lies below the end of a; the rows in between lead back to it.
    below = F.lit(1 << (2 * most)).cast("bigint") - F.call_function("shiftleft", long(1), F.greatest(F.lit(0), F.size(a) - F.size(b) + most))
    found = F.aggregate(equal, start, column, lambda s: s["edits"] - F.bit_count(s["up"].bitwiseAND(below)) + F.bit_count(s["down"].bitwiseAND(below)))
    return F.when(F.abs(F.size(a) - F.size(b)) <= most, found).otherwise(most + 1)


def _counts(line: Column) -> Column:
    """Whether a line can be a repeat of its own; blank lines, brackets and list marks belong to the lines around them."""
    return (F.length(line) >= LEAST_CHARS) | line.rlike(r"[\p{L}\p{N}]")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, plus ``n_lines`` and ``n_removed``.

    ``docs`` has a unique, non-null ``doc_id`` and a ``text``; all columns stay, but older ones named
    ``n_lines`` or ``n_removed`` are replaced. Lines are cut at line feeds, words at spaces, and lines are
    ordered by ``doc_id`` and place. A line goes if an earlier one equals it, or can be made of it by inserting,
    deleting or replacing a word, or two words if both lines have at least ``LONG_LINE``; with fewer than
    ``LEAST_WORDS`` words in one of them, only equal lines count. Blank lines and mere marks go when nothing
    else is left of their text. A text that loses all its lines becomes empty, a null stays null with no lines,
    and an empty table stays empty.
    """
    docs = docs.drop("n_lines", "n_removed")
    scratch = Scratch(docs.sparkSession, "line-dedup")
    cut = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("place", "line")).where(_counts(F.col("line")))
    split = cut.withColumn("words", F.split("line", " ", -1)).withColumn("n", F.size("words"))
    lines = scratch.keep(
        split.select(
            "doc_id", "place", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line", F.length("line")).alias("h2"),
            own_keys(F.col("words"), F.col("n")).alias("own"), probe_keys(F.col("words"), F.col("n")).alias("probes"),
        ),
        "lines",
    )
    order = F.col("doc_id").cast("decimal(20,0)") * F.lit(_ROW).cast("decimal(11,0)") + F.col("place").cast("decimal(11,0)")
    firsts = scratch.keep(
        lines.groupBy("h1", "h2").agg(F.min(order).alias("o")).select(
            "h1", "h2", F.floor(F.col("o") / F.lit(_ROW).cast("decimal(11,0)")).cast("bigint").alias("first_doc"),
            F.pmod("o", F.lit(_ROW).cast("decimal(11,0)")).cast("int").alias("first_place"),
        ),
        "firsts",
    )
    posts = lines.select("doc_id", "place", "h1", F.size("own").alias("n_own"), F.posexplode(F.concat("own", "probes")).alias("i", "key")).select(
        "doc_id", "place", "h1", "key", (F.col("i") < F.col("n_own")).alias("own")
    )
    # Keys under which a line was posted and another one meets it.
    met = posts.groupBy("key").agg(F.min("h1").alias("low"), F.max("h1").alias("high"), F.max("own").alias("own")).where("own and low <> high")
    first_places = firsts.select(F.col("first_doc").alias("doc_id"), F.col("first_place").alias("place"))
    posts = scratch.keep(posts.join(met.select("key"), "key", "left_semi").join(first_places, ["doc_id", "place"], "left_semi").drop("h1"), "posts")
    needed = posts.select("doc_id", "place").distinct()
    # Whether words of each of 64 kinds occur an odd number of times; an edit changes two of these bits at most.
    parity = F.aggregate("words", F.lit(0).cast("bigint"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), w.bitwiseAND(63))))
    hashed = F.transform(F.split("line", " ", -1), lambda w: F.hash(w))
    texts = scratch.keep(
        cut.join(broadcast_if_small(scratch.keep(needed, "needed")), ["doc_id", "place"]).select("doc_id", "place", hashed.alias("words")).withColumn("parity", parity),
        "texts",
    )
    posts = posts.join(texts, ["doc_id", "place"])
    # A line needs one earlier neighbour, so the search for it ends at the first; pairs are never listed.
    later = posts.alias("b")
    other = posts.select(*[F.col(c).alias(f"a_{c}") for c in posts.columns])
    earlier = (F.col("a_doc_id") < F.col("b.doc_id")) | ((F.col("a_doc_id") == F.col("b.doc_id")) & (F.col("a_place") < F.col("b.place")))
    limit = allowed_edits(F.least(F.size("a_words"), F.size("b.words")))
    alike = F.bit_count(F.col("a_parity").bitwiseXOR(F.col("b.parity"))) <= 2 * limit
    within = words_apart(F.col("a_words"), F.col("b.words")) <= limit
    near = (
        later.join(other, (F.col("a_key") == F.col("b.key")) & (F.col("a_own") | F.col("b.own")) & earlier & alike & within, "left_semi")
        .select(F.col("doc_id").alias("first_doc"), F.col("place").alias("first_place"), F.lit(True).alias("near"))
        .distinct()
    )
    removed = scratch.keep(
        lines.select("doc_id", "place", "h1", "h2")
        .join(firsts.join(near, ["first_doc", "first_place"], "left"), ["h1", "h2"])
        .where("near or doc_id <> first_doc or place <> first_place")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("removed")),
        "removed",
    )
    scratch.drop("lines", "posts", "needed", "texts", "firsts")
    # The document's own columns stay apart from those added here, whatever their names.
    own, gone = F.col("d.text"), F.col("r.removed")
    parts = F.split(own, "\n", -1)
    nothing_left = F.size(gone) == F.size(F.filter(parts, lambda line: _counts(line)))
    left = F.filter(parts, lambda line, place: ~F.array_contains(gone, place))
    text = F.when(gone.isNull(), own).when(nothing_left, "").otherwise(F.array_join(left, "\n"))
    return docs.alias("d").join(broadcast_if_small(removed).alias("r"), F.col("d.doc_id") == F.col("r.doc_id"), "left").select(
        *[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns],
        F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"),
        F.when(gone.isNull(), 0).when(nothing_left, F.size(parts)).otherwise(F.size(gone)).alias("n_removed"),
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` without lines that an earlier one repeats."""
    return drop_repeated_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
