"""Left lookups by key with fixed defaults for misses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_lookup(df: DataFrame, lookup: DataFrame, on: Sequence[tuple[str, str]],
                defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Left-join ``lookup`` to ``df`` on pairs of (df column, lookup column).

    Every ``df`` row is kept; a key with several lookup rows gives several rows.
    Lookup key columns are dropped from the result and ``defaults`` fills the given
    lookup columns where they are null, whether stored null or unmatched.

    Rows whose key is null can never match, so they skip the join: otherwise every
    one of them would hash to the same shuffle partition and form one hot task.
    """
    defaults = dict(defaults or {})
    left_keys = [l for l, _ in on]
    right_keys = [r for _, r in on]
    values = [c for c in lookup.columns if c not in right_keys]
    null_key = F.lit(False)
    for k in left_keys:
        null_key = null_key | F.col(k).isNull()

    renamed = lookup.select(*[F.col(f"`{r}`").alias(f"_k{i}") for i, r in enumerate(right_keys)],
                            *[F.col(f"`{v}`") for v in values])
    cond = [F.col(l) == F.col(f"_k{i}") for i, l in enumerate(left_keys)]
    matched = (df.filter(~null_key).join(renamed, cond, "left")
               .drop(*[f"_k{i}" for i in range(len(right_keys))]))
    types = dict(lookup.dtypes)
    unmatched = df.filter(null_key).select(
        "*", *[F.lit(None).cast(types[v]).alias(v) for v in values])
    out = matched.unionByName(unmatched)
    if defaults:
        out = out.withColumns({c: F.coalesce(F.col(f"`{c}`"), v) for c, v in defaults.items()})
    return out
