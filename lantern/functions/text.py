"""Column expressions for the film catalog's text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder written where a source has no value for a name or list.
BLANK = " "
UNKNOWN = "unknown"
# Genre renames and drops applied to every source.
GENRE_RENAMES = {"Science Fiction": "Sci-Fi"}
GENRE_DROPS = ("TV Movie",)
# Markers inside credit text: director ends before the first, actors follow the last.
DIRECTOR_MARK = " (director"
SCREENPLAY_MARK = "screenplay); "
ACTOR_SEPARATOR = ", "


def strip_trailing_space(col: Column) -> Column:
    """Remove trailing white space, including U+00A0 no-break spaces."""
    return F.regexp_replace(col, r"[\s\u00A0]+$", "")


def genre_names(records: Column) -> Column:
    """Ordered genre names after renames and drops (array of strings)."""

    def rename(n: Column) -> Column:
        out = None
        for src, dst in GENRE_RENAMES.items():
            out = F.when(n == src, F.lit(dst)) if out is None else out.when(n == src, F.lit(dst))
        return out.otherwise(n) if out is not None else n

    names = F.transform(records, lambda r: rename(r["name"]))
    return F.filter(names, lambda n: ~n.isin(*GENRE_DROPS) | n.isNull())


def joined_or_null(names: Column, empty: str | None) -> Column:
    """Space-join names; a null name makes the result null; an empty list gives ``empty``."""
    has_null = F.exists(names, lambda n: n.isNull())
    return (
        F.when(names.isNull() | has_null, F.lit(None))
        .when(F.size(names) == 0, F.lit(empty))
        .otherwise(F.array_join(names, " "))
    )


def credit_director(text: Column) -> Column:
    """Text before the first ``' (director'``, or all of it."""
    return F.substring_index(text, DIRECTOR_MARK, 1)


def credit_actor(text: Column, k: int) -> Column:
    """The k-th (1-based) name after the last ``'screenplay); '``, else a blank; null text stays null."""
    names = F.split(F.substring_index(text, SCREENPLAY_MARK, -1), ACTOR_SEPARATOR, -1)
    return F.when(text.isNotNull(), F.coalesce(F.get(names, k - 1), F.lit(BLANK)))
