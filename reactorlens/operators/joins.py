"""Joining the large readings to small lookup tables.

Broadcasting copies a table to every executor, so a side is only marked for broadcast
once its size has been checked. A side over the limit joins by a shuffle on the keys
instead; adaptive execution may still turn that into a broadcast at run time when the
shuffled side proves small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows, else as is.

    ``known_rows`` skips the check when the caller built ``df`` and knows its size;
    otherwise at most ``max_rows + 1`` rows are counted.
    """
    rows = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def keyed_join(left: DataFrame, right: DataFrame, keys: Sequence[str], known_rows: int | None = None) -> DataFrame:
    """Inner join of a large ``left`` to a usually small ``right`` on null-safe keys."""
    renamed = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys]
    joined = left.join(broadcast_if_small(renamed, known_rows=known_rows), on=cond, how="inner")
    return joined.drop(*[f"_k_{k}" for k in keys])
