"""Stream the rows of a group past a few rows of context, in bounded memory.

A join repeats its context for every row, and a grouped Python function holds
a whole group at once. Here the context rows ("heads") of a key arrive first
in the same task, then the key's other rows pass by in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Group:
    """What to do with one key's rows. Each method may return a table."""

    def head(self, rows: pa.Table) -> None:
        """Context rows; all of them come before the first call of ``rows``."""

    def rows(self, rows: pa.Table) -> pa.Table | None:
        """The next rows of the key."""

    def end(self) -> pa.Table | None:
        """After the last row of the key."""


def stream_groups(heads: DataFrame, rows: DataFrame, key: str, make: Callable[[], Group], schema: str | StructType,
                  order: str | None = None) -> DataFrame:
    """Run ``make()`` for each value of the BIGINT column ``key``, never null,
    over its rows in ``heads`` and then its rows in ``rows``, these sorted by
    their column ``order`` if given."""

    def side(df: DataFrame, kind: int):
        return df.select(F.col(key).cast("bigint").alias("key"), F.lit(kind).alias("kind"),
                         F.struct(*[c for c in df.columns if c != key]).alias(f"side{kind}"))

    both = side(heads, 0).unionByName(side(rows, 1), allowMissingColumns=True)
    ordered = both.select("key", "kind", "side0", "side1").repartition("key").sortWithinPartitions(
        "key", "kind", *([F.col("side1")[order]] if order else []))

    def run(batches):
        group, current = None, None
        for batch in batches:
            keys, kinds = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (kinds[1:] != kinds[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                if a == b:
                    continue
                if group is None or keys[a] != current:
                    out = group.end() if group else None
                    if out is not None:
                        yield from out.to_batches()
                    group, current = make(), keys[a]
                part = pa.Table.from_struct_array(batch.column(2 + int(kinds[a])).slice(a, b - a))
                out = group.rows(part) if kinds[a] else group.head(part)
                if out is not None:
                    yield from out.to_batches()
        out = group.end() if group else None
        if out is not None:
            yield from out.to_batches()

    return ordered.mapInArrow(run, schema)
