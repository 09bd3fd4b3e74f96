"""Newest-row selection ("DISTINCT ON" / top-1 per key).

Both forms aggregate instead of sorting whole partitions: ``groupBy`` with
``max_by`` / ``max(struct)`` runs a map-side partial aggregation, so a key
that holds a large share of the rows (a heavily polled instrument) is
collapsed before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_row(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Ties on the whole tuple pick one row; include a unique column last in
    ``order`` to make the choice deterministic.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def newest_version_rows(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """All rows that share the greatest ``order`` tuple of their ``keys``.

    Used where a snapshot contributes several rows (the elements of the
    newest payload).  The per-key maximum is a small aggregate that is joined
    back null-safely.
    """
    best = df.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_best"))
    cond = [df[k].eqNullSafe(best[k]) for k in keys] + [F.struct(*[df[o] for o in order]) == best["_best"]]
    return df.join(best, cond, "left_semi")
