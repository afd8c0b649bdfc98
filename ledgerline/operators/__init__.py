"""Relational building blocks shared by the jobs."""

from ledgerline.operators.asof import latest_at_or_before
from ledgerline.operators.hierarchy import resolve_ultimate_parent
from ledgerline.operators.lookups import broadcast_if_small, reindex_domain

__all__ = [
    "latest_at_or_before",
    "resolve_ultimate_parent",
    "broadcast_if_small",
    "reindex_domain",
]
