"""Exact-size, repeatable samples per group.

Each row gets a pseudo-random key ``xxhash64(id, seed)``; a group keeps its
``n`` rows with the smallest keys (ties broken by id).  The rank comes from
distributed running counts, so the selection depends only on the data and the
seed — never on partitioning — and a large group is never ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.prefix import running_totals


def sample_per_group(df: DataFrame, group: list[str], row_id: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, group size) rows of each group, same rows for the same seed."""
    keyed = df.withColumn("_key", F.xxhash64(F.col(row_id), F.lit(seed))).withColumn("_one", F.lit(1))
    ranked = running_totals(keyed, group, "_key", ["_one"], tiebreak=row_id)
    return ranked.where(F.col("_one_cum") <= n).drop("_key", "_one", "_one_cum")
