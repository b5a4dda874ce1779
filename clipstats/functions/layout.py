"""File layout for partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clustered_for_write(df: DataFrame, keys: list[str]) -> DataFrame:
    """Bring the rows of each output partition (``keys``) together, as a few files of bounded size.

    Without a shuffle every task writes one file per partition value it holds.
    Adaptive execution splits a value whose rows exceed
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` and joins small ones,
    from sizes measured in the shuffle itself.
    """
    return df.hint("rebalance", *[F.col(key) for key in keys])
