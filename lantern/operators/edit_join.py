"""Pairs of strings within a few edits of each other, without comparing all pairs.

A string is cut into one segment more than there may be edits, so at least one
segment survives unchanged. Each segment is a key together with its number and
the length of the whole string. The other side looks up the substrings that such
a segment could have become: for every length within reach and every shift that
the edits on both sides of the segment allow. Only pairs that meet at a key are
compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(length: Column, number: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a segment of a string; the last segments take what is left over."""
    size, rest = F.floor(length / (edits + 1)), length % (edits + 1)
    longer = number - (edits + 1) + rest  # how many of the segments before this one are longer by one
    return number * size + F.greatest(longer, F.lit(0)), size + F.when(longer >= 0, 1).otherwise(0)


def _key(text: Column, length: Column, number: int, start: Column, size: Column) -> Column:
    piece = F.substring(text, (start + 1).cast("int"), size.cast("int"))
    return F.struct(length.cast("int").alias("length"), F.lit(number).alias("number"), piece.alias("piece"))


def segment_keys(text: Column, edits: int) -> Column:
    """The keys under which a string is found: one per segment."""
    length = F.length(text)
    return F.array(*[_key(text, length, i, *_segment(length, i, edits)) for i in range(edits + 1)])


def lookup_keys(text: Column, edits: int) -> Column:
    """The keys at which a string meets every string within ``edits`` edits."""
    own = F.length(text)
    keys = []
    for longer in range(-edits, edits + 1):  # by how much this string is longer than the other
        other = own - longer
        for i in range(edits + 1):
            start, size = _segment(other, i, edits)
            for shift in range(-((edits - longer) // 2), (edits + longer) // 2 + 1):
                fits = (other >= 0) & (start + shift >= 0) & (start + shift + size <= own)
                keys.append(F.when(fits, _key(text, other, i, start + shift, size)))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def edit_join(left: DataFrame, right: DataFrame, edits: int) -> DataFrame:
    """``(left, right, edits)`` for all pairs of strings that take at most ``edits`` single-character edits.

    Both frames hold distinct strings in their first column; nulls match nothing. Characters are Unicode
    code points, and an edit inserts, deletes or replaces one. Each pair comes once.
    """
    a = left.select(F.col(left.columns[0]).alias("left"))
    b = right.select(F.col(right.columns[0]).alias("right"))
    met = a.withColumn("key", F.explode(lookup_keys(F.col("left"), edits))).join(
        b.withColumn("key", F.explode(segment_keys(F.col("right"), edits))), "key"
    )
    compared = met.select("left", "right", F.levenshtein("left", "right", edits).alias("edits"))
    return compared.where(F.col("edits") >= 0).distinct()
