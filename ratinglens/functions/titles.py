"""Column functions over catalog titles and genre strings.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genres are joined with a literal pipe; split takes a regex, so the pipe is
# put in a character class.
GENRE_SEPARATOR = "[|]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_from_suffix(title: Column | str = "title") -> Column:
    """Release year read from the four characters before the title's last one.

    ``Name (1994)`` gives 1994. Anything but four ASCII digits there (no year,
    trailing spaces, a year range) gives NULL.
    """
    t = _col(title)
    four = F.when(F.length(t) >= 5, F.substring(t, -5, 4))
    return F.when(four.rlike("^[0-9]{4}$"), four.cast("int"))


def year_first_match(title: Column | str = "title") -> Column:
    """Release year from the first ``(dddd)`` group anywhere in the title, else NULL.

    For ``Rewind (1984) (2001)`` this gives 1984 where the suffix rule gives 2001.
    """
    digits = F.regexp_extract(_col(title), r"\(([0-9]{4})\)", 1)
    return F.when(digits != "", digits.cast("int"))


def search_title(title: Column | str = "title") -> Column:
    """Poster lookup key: text before the first ``(``, spaces trimmed.

    Empty when the title starts with ``(``.
    """
    return F.trim(F.substring_index(_col(title), "(", 1))


def genre_list(genres: Column | str = "genres") -> Column:
    """Genre pieces split on the literal pipe, in order, empty pieces kept.

    NULL genres give NULL.
    """
    return F.split(_col(genres), GENRE_SEPARATOR, -1)


def has_genre_substring(genres: Column | str, genre: str | Column) -> Column:
    """True when the genre string contains ``genre`` anywhere (case-sensitive).

    ``Live-Action`` contains ``Action``; NULL genres give NULL, which filters
    treat as no match.
    """
    g = F.lit(genre) if isinstance(genre, str) else genre
    return _col(genres).contains(g)


def has_genre_token(genres: Column | str, genre: str | Column) -> Column:
    """True when one pipe-separated piece equals ``genre`` exactly."""
    g = F.lit(genre) if isinstance(genre, str) else genre
    return F.array_contains(genre_list(genres), g)
