"""Reshaping: distinct rows, label pivots, long-to-wide counts and unions by name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from locusforge.config import LABELS


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """Distinct rows of ``df``, placed by ``keys`` so that a join on them shuffles no further.

    ``distinct`` places rows by all their columns, and a join then shuffles them again.  Here
    they are shuffled once.  Each batch gives up its copies before that, so a row stored very
    often doesn't gather in one task.
    """
    def without_copies(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            yield from rows.group_by(rows.column_names, use_threads=False).aggregate([]).to_batches()

    if all(isinstance(f.dataType, AtomicType) for f in df.schema):
        df = df.mapInArrow(without_copies, df.schema)
    return df.repartition(*keys).distinct()


def pivot_labels(elements: DataFrame, labels: Sequence[str] = LABELS,
                 keys: Sequence[str] = ("chrom", "start", "end"),
                 label: str = "cCRE_label") -> DataFrame:
    """One row per element interval with a boolean column per known label.

    A label column is true when any row of the interval carries that label, so
    repeated lines are tolerated.  Labels outside ``labels`` are kept, sorted, in
    ``other_labels``: they never become columns but still tell intervals apart.
    """
    known = F.col(label).isin(list(labels))
    flags = [F.max(F.col(label) == F.lit(name)).alias(name) for name in labels]
    return (elements.groupBy(*keys)
            .agg(*flags,
                 F.array_sort(F.collect_set(F.when(~known, F.col(label)))).alias("other_labels")))


def widen_counts(df: DataFrame, counts: str, names: Sequence[str], dtype: str = "long",
                 default: int = 0) -> DataFrame:
    """Spread a ``map<name, count>`` column into one column per name, in order.

    Counts travel as one map column until this point so that whole-stage code
    generation is not broken by hundreds of fields.  With ``tinyint``, a count above 127
    stops the job whatever the session's ANSI setting.
    """
    def column(name: str):
        count = F.coalesce(F.col(counts)[F.lit(name)], F.lit(default))
        if dtype == "tinyint":
            count = F.when(count > 127, F.raise_error(F.concat(
                F.lit(f"count above 127 in {name}: "), count.cast("string"))).cast("long")) \
                .otherwise(count)
        return count.cast(dtype).alias(name)

    cols = [column(n) for n in names]
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c != counts], *cols)


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Append tables, aligning columns by name; a column a table lacks becomes null."""
    frames = list(frames)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def preview(df: DataFrame, n: int = 5, order: Sequence[str] = ("chrom", "start")) -> DataFrame:
    """The first ``n`` rows in a stated order, for a quick look at an intermediate."""
    return df.orderBy(*[F.col(f"`{c}`") for c in order]).limit(n)
