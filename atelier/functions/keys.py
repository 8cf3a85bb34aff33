"""Natural-key expressions: stable hashes, key text and NULL-part reasons."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unit separator between key parts in a printed key.
KEY_SEPARATOR = "\u001f"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stable_hash(*cols) -> Column:
    """64-bit hash of the given columns; the same on every executor and run."""
    return F.xxhash64(*[_col(c) for c in cols])


def _as_text(c: Column, dtype: T.DataType | None) -> Column:
    # Decimals print as plain digits with their scale: no grouping, no exponent.
    return c.cast("string")


def joined_key_text(df, cols: list[str]) -> Column:
    """The key parts as text, joined by U+001F, in the given order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(KEY_SEPARATOR, *[_as_text(F.col(c), types.get(c)) for c in cols])


def null_parts(cols: list[str]) -> Column:
    """Names of the columns that are NULL, in the given order, joined by ','.

    An empty string when none is NULL.
    """
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])


@lru_cache(maxsize=1)
def _folded_letters() -> tuple[str, str]:
    """Lower-case letters whose simple case folding is another letter, and that letter."""
    letters = [c for c in map(chr, range(0x110000)) if c == c.lower() and len(c.casefold()) == 1 and c.casefold() != c]
    return "".join(letters), "".join(c.casefold() for c in letters)


def lower_email(email) -> Column:
    """An email in lower case, without leading or trailing white space.

    White space is Unicode white space, not only ASCII blanks.
    """
    return F.lower(F.regexp_replace(_col(email), r"(?U)^\s+|\s+$", ""))


def normalized_email(email) -> Column:
    """An email without leading or trailing white space, with case folded."""
    return F.translate(lower_email(email), *_folded_letters())
