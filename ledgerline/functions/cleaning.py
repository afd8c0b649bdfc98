"""Cleaning of text typed into the intake sheet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag words that mean "no" once trimmed and lower-cased.
FALSE_WORDS = ["false", "f", "no", "n", "0"]

# Leading or trailing white space in any script.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, not only ASCII spaces."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def to_flag(c: Column | str, mode: str = "parse") -> Column:
    """Turn flag text into a boolean that is never null.

    ``parse``: false for null, blank, or (trimmed, any case) false/f/no/n/0;
    every other text is true, so ``maybe`` and ``yes`` are true.
    ``truthy``: the permissive rule, false only for null or the empty
    string, so ``false``, ``0`` and a single space are true.
    """
    value = _col(c)
    if mode == "truthy":
        return F.coalesce(value != F.lit(""), F.lit(False))
    if mode != "parse":
        raise ValueError(f"unknown flag mode {mode!r}")
    word = F.lower(trim_space(value))
    return F.coalesce((word != F.lit("")) & ~word.isin(*FALSE_WORDS), F.lit(False))


def to_int_prefix(c: Column | str) -> Column:
    """The base-10 integer at the start of the text, after optional white space and sign.

    `` 45 yrs`` gives 45, ``32.9`` gives 32, ``1e2`` gives 1; text without a
    leading integer, or one outside the 32-bit range, gives null.
    """
    digits = F.regexp_extract(_col(c), r"(?U)^\s*([+-]?[0-9]+)", 1)
    return F.when(digits != F.lit(""), digits).try_cast("int")
