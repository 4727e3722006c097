"""Deterministic de-duplication.

``keep_greatest`` keeps one row per key: the greatest by a column order, with
null the lowest value. It is a grouped ``max`` over a struct, so Spark combines
rows map-side before the shuffle: a key holding a large share of the rows is
reduced in every task instead of landing whole on one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` (null counts as a value).

    The row kept is the greatest by ``order`` then by the remaining columns in
    schema order, each compared with null lowest. Output keeps ``df``'s columns
    and order.
    """
    keys = list(keys)
    order = list(order or [])
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = order + rest
    if not ranked:
        return df.select(*keys).distinct()
    best = F.max(F.struct(*[F.col(c) for c in ranked])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in ranked]).select(
        *df.columns
    )

