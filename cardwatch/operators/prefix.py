"""Distributed running totals over an ordered key, per group.

``Window.partitionBy(group).orderBy(key)`` sends a whole group to one task; a
global running total (every threshold of a cost curve, every value of an
empirical distribution) would then run on a single core.  Instead:

1. the key range of each group is cut into ``buckets`` slices at approximate
   quantiles of the key (one small aggregate, stored so that every branch and
   every repeated task sees the same buckets);
2. running totals are computed inside each (group, bucket) partition;
3. the totals of earlier buckets come from a per-(group, bucket) aggregate —
   ``groups x buckets`` rows — prefix-summed and joined back on
   (group, bucket), the same key the bucket windows are partitioned on.

Input rows must be unique on (group, key): pre-aggregate first, which also
collapses ties and shrinks the data before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import materialize


def running_totals(
    df: DataFrame,
    group: list[str],
    key: str,
    values: list[str],
    descending: bool = False,
    buckets: int = 64,
    inclusive: bool = True,
    suffix: str = "_cum",
    tiebreak: str | None = None,
) -> DataFrame:
    """Add ``<value><suffix>`` = sum of ``value`` over rows of the group whose key is
    at or before this row's key in the chosen order (``inclusive``) or strictly before.
    """
    probs = [i / buckets for i in range(1, buckets)]
    edges = df.groupBy(*group).agg(F.percentile_approx(key, probs, 10_000).alias("_edges"))
    edges = materialize(df.sparkSession, edges, "slice_edges")
    keyed = df.join(edges, group, "left") if group else df.crossJoin(edges)
    # number of edges at or below the key: a bucket id increasing with the key
    bucket = F.size(F.filter("_edges", lambda e: e <= F.col(key)))
    keyed = keyed.withColumn("_bucket", (-bucket if descending else bucket)).drop("_edges")

    ordering = [F.col(key).desc() if descending else F.col(key).asc()]
    if tiebreak:
        ordering.append(F.col(tiebreak).desc() if descending else F.col(tiebreak).asc())
    frame_end = Window.currentRow if inclusive else -1
    local = Window.partitionBy(*group, "_bucket").orderBy(*ordering).rowsBetween(
        Window.unboundedPreceding, frame_end
    )
    with_local = keyed.select(
        "*", *[F.coalesce(F.sum(v).over(local), F.lit(0)).alias(f"_local_{v}") for v in values]
    )
    totals = keyed.groupBy(*group, "_bucket").agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "_bucket", *[F.coalesce(F.sum(f"_bt_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in values]
    )
    out = with_local.join(offsets, [*group, "_bucket"], "left")
    return out.select(
        *df.columns,
        *[(F.col(f"_local_{v}") + F.col(f"_off_{v}")).alias(f"{v}{suffix}") for v in values],
    )
