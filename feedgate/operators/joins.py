"""Joining file text to file listings: broadcast the listing only when it is proven small.

File text (one row per physical line) is by far the largest input; the keys
it is joined to come from the listing (one row per file).  Spark's planner
judges sizes from file statistics, and compressed text can look small enough
to broadcast, which would ship every line to every executor.  Here the
listing side is counted first (a cheap aggregate over the listing, stopping
at the limit) and broadcast only below ``BROADCAST_ROWS``; above it the join
is a plain shuffle join, never a broadcast of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Listing rows that may be broadcast: about 200k keys of ~150 bytes, ~30 MB.
BROADCAST_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_to_listing(
    text: DataFrame, listing: DataFrame, on: str | list[str], how: str = "inner", max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """``text.join(listing, on, how)`` with ``listing`` broadcast when it is proven small."""
    if is_small(listing, max_rows):
        return text.join(F.broadcast(listing), on, how)
    return text.join(listing.hint("shuffle_hash"), on, how)
