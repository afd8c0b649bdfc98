"""Join keys that tolerate the spelling drift between the deal export and its lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import trim_space


def product_key(c: Column | str) -> Column:
    """Remove every ASCII space (U+0020) and lower-case; tabs and hyphens stay.

    ``GTXPro``, ``GTX Pro`` and ``gtx  pro`` share a key, ``GTX-Pro`` does not.
    """
    return F.lower(F.replace(F.col(c) if isinstance(c, str) else c, F.lit(" "), F.lit("")))


def fold_key(c: Column | str) -> Column:
    """Trim leading and trailing white space and lower-case, for near-match lookups."""
    return F.lower(trim_space(c))


def name_key(c: Column | str) -> Column:
    """A person's name without case, extra spacing and order: ``Last, First`` equals ``First Last``.

    Only a single comma counts as such an order; accents, apostrophes and hyphens stay.
    """
    name = F.col(c) if isinstance(c, str) else c
    turned = F.regexp_replace(name, "^([^,]*),([^,]*)$", "$2 $1")
    return F.lower(trim_space(F.regexp_replace(turned, r"(?U)\s+", " ")))
