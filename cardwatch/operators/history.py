"""Strictly-earlier card history features, robust to hot cards.

For each transaction t of a card, history = the card's transactions with a time
strictly before t (rows in the same instant never see each other):

* counts in [t - 1 h, t), [t - 24 h, t), [t - 7 d, t) and the 24 h spend;
* the running count, average and latest time over all history;
* the count of earlier transactions in the same category.

Plan shape
----------
A plain ``Window.partitionBy(card)`` puts a whole card in one task, and a
sliding range frame re-aggregates its buffer on every row.  Both break when
one card holds a large share of the data.  Here every card is cut into
fixed time chunks of ``chunk_days`` (at least the longest window, 7 days) and
the window key is ``(card, chunk)``:

1. Each transaction is sent to its chunk, and a *context* copy of its time and
   amount to the next one (so the first week of a chunk sees the end of the
   previous one).  There it adds three *probes* at t - 1 h, t - 24 h, t - 7 d.
2. One ordered window per ``(card, chunk)`` computes growing-frame running
   totals of events strictly before each event time.  A window count is then
   ``N(< t) - N(< t - w)``: linear in the rows, never quadratic.
3. A second window on ``(card, chunk, t)`` (same exchange, new sort) hands the
   probe values back to the transactions of that moment.
4. Totals of all earlier chunks (count, spend, latest time, per-category
   counts) come from a small aggregate per ``(card, chunk)`` prefix-summed per
   card and joined on ``(card, chunk)``; the join key matches the window
   partitioning, so the large side is not shuffled again.

One hash exchange of the transactions (plus the context copies) serves all
windows; a hot card is spread over as many tasks as it has chunks.  The other
columns of a transaction are one value, which copies and probes don't have, so
that sorting them takes little memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.scalars import DAY_US, HOUR_US, MICROS, WEEK_US, epoch_micros

#: Amounts are summed in so many parts of one.
UNITS = 1_000_000.0

# Window widths of the count features, in microseconds.
WINDOWS_US = {"1h": HOUR_US, "24h": DAY_US, "7d": WEEK_US}

HISTORY_COLUMNS = [
    "card_txn_count_1h", "card_txn_count_24h", "card_txn_count_7d", "card_amt_sum_24h",
    "card_txn_number", "card_avg_amt_prior", "amt_to_card_avg_ratio", "secs_since_last_txn",
    "category_txns_prior",
]

_OWN, _CONTEXT, _PROBE = 0, 1, 2


def card_history(
    txns: DataFrame,
    carry: list[str],
    card: str = "cc_num",
    ts: str = "trans_ts",
    amt: str = "amt",
    category: str = "category",
    row_id: str = "trans_num",
    chunk_days: int = 7,
) -> DataFrame:
    """Add the history columns of :data:`HISTORY_COLUMNS` (and ``prev_us``) to ``txns``.

    ``row_id`` and the columns in ``carry`` are kept.
    """
    chunk_us = chunk_days * DAY_US
    if chunk_us < max(WINDOWS_US.values()):
        raise ValueError("chunk_days must cover the longest history window (7 days)")

    keep = list(dict.fromkeys([row_id, card, amt, category, *carry]))
    base = txns.select(
        *[F.col(c) for c in keep if c != ts],
        F.col(ts),
        epoch_micros(ts).alias("_us"),
    ).withColumn("_chunk", ((F.col("_us") - F.pmod(F.col("_us"), F.lit(chunk_us))) / F.lit(chunk_us)).cast("long"))

    def copy(kind, chunk_shift):
        return F.struct(F.lit(kind).alias("_copy"), (F.col("_chunk") + F.lit(chunk_shift)).alias("_ev_chunk"))

    def event(kind, us, probe):
        return F.struct(F.lit(kind).alias("_kind"), us.alias("_ev_us"), F.lit(probe).alias("_probe"))

    carried = [c for c in dict.fromkeys([*keep, ts]) if c != card]
    copies = base.select("*", F.inline(F.array(copy(_OWN, 0), copy(_CONTEXT, 1)))).select(
        card, F.col("_ev_chunk").alias("_chunk"), "_us", "_copy", exact_units(amt).alias("_units"),
        F.when(F.col("_copy") == _OWN, F.struct(*carried)).alias("_txn"),
    ).repartition(card, "_chunk")
    own_events = F.array(
        event(_OWN, F.col("_us"), 0),
        *[event(_PROBE, F.col("_us") - F.lit(w), i + 1) for i, w in enumerate(WINDOWS_US.values())],
    )
    exploded = copies.select("*", F.inline(F.when(F.col("_copy") == _OWN, own_events).otherwise(F.array(event(_CONTEXT, F.col("_us"), 0)))))
    is_own = F.col("_kind") == _OWN
    is_data = F.col("_kind") != _PROBE
    events = exploded.select(
        card, "_chunk", "_us", "_ev_us", "_kind", "_probe",
        F.when(is_data, F.lit(1)).otherwise(F.lit(0)).alias("_is_data"),
        F.when(is_data, F.col("_units")).otherwise(F.lit(0)).alias("_data_amt"),
        F.when(is_data, F.col("_ev_us")).alias("_data_us"),
        is_own.cast("int").alias("_is_own"),
        F.when(is_own, F.col("_units")).otherwise(F.lit(0)).alias("_own_amt"),
        F.when(is_own, F.col("_txn")).alias("_txn"),
    )

    before = (
        Window.partitionBy(card, "_chunk").orderBy("_ev_us").rangeBetween(Window.unboundedPreceding, -1)
    )
    running = events.select(
        "*",
        F.coalesce(F.sum("_is_data").over(before), F.lit(0)).alias("_n_lt"),
        F.coalesce(F.sum("_data_amt").over(before), F.lit(0)).alias("_s_lt"),
        F.max("_data_us").over(before).alias("_prev_local"),
        F.coalesce(F.sum("_is_own").over(before), F.lit(0)).alias("_n_local"),
        F.coalesce(F.sum("_own_amt").over(before), F.lit(0)).alias("_s_local"),
    ).where(F.col("_kind") != _CONTEXT)

    per_moment = Window.partitionBy(card, "_chunk", "_us")
    probe_vals = []
    for i, name in enumerate(WINDOWS_US):
        probe_vals.append(
            F.max(F.when(F.col("_probe") == i + 1, F.col("_n_lt"))).over(per_moment).alias(f"_n_lt_{name}")
        )
    probe_vals.append(
        F.max(F.when(F.col("_probe") == 2, F.col("_s_lt"))).over(per_moment).alias("_s_lt_24h")
    )
    gathered = running.select("*", *probe_vals).where(F.col("_kind") == _OWN).select("*", "_txn.*").drop("_txn")

    # own-chunk rows of the same card and category strictly earlier
    cat_before = (
        Window.partitionBy(card, "_chunk", category)
        .orderBy("_ev_us")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    local = gathered.select("*", F.count(F.lit(1)).over(cat_before).alias("_cat_local"))

    offsets = chunk_offsets(base, card, category, amt)
    joined = local.join(offsets, [card, "_chunk"], "left")

    n_hist = F.col("_n_local") + F.coalesce(F.col("_n_before"), F.lit(0))
    s_hist = F.col("_s_local") + F.coalesce(F.col("_s_before"), F.lit(0))
    avg_prior = F.when(n_hist > 0, s_hist / UNITS / n_hist)
    prev_us = F.coalesce(F.col("_prev_local"), F.col("_max_before"))
    count_24h = F.col("_n_lt") - F.col("_n_lt_24h")
    out = joined.select(
        *[F.col(c) for c in dict.fromkeys([*keep, ts])],
        (F.col("_n_lt") - F.col("_n_lt_1h")).cast("int").alias("card_txn_count_1h"),
        count_24h.cast("int").alias("card_txn_count_24h"),
        (F.col("_n_lt") - F.col("_n_lt_7d")).cast("int").alias("card_txn_count_7d"),
        F.when(count_24h > 0, (F.col("_s_lt") - F.col("_s_lt_24h")) / UNITS).otherwise(F.lit(0.0)).alias(
            "card_amt_sum_24h"
        ),
        n_hist.cast("int").alias("card_txn_number"),
        avg_prior.alias("card_avg_amt_prior"),
        F.when(avg_prior != 0, F.col(amt) / avg_prior).alias("amt_to_card_avg_ratio"),
        ((F.col("_ev_us") - prev_us) / F.lit(float(MICROS))).alias("secs_since_last_txn"),
        (F.col("_cat_local") + F.coalesce(F.try_element_at("_cat_before", F.col(category)), F.lit(0)))
        .cast("int")
        .alias("category_txns_prior"),
        prev_us.alias("prev_us"),
    )
    return out


def exact_units(amt: str) -> Column:
    """An amount in whole millionths, whose sums don't depend on the order of rows."""
    return F.round(F.col(amt) * UNITS).cast("long")


def chunk_offsets(base: DataFrame, card: str, category: str, amt: str) -> DataFrame:
    """Totals of all chunks before each (card, chunk): count, spend, latest time, per-category counts.

    Built from a map-side-combined aggregate per (card, category, chunk); the
    per-card windows run over chunk totals, a few rows per card-week.
    """
    per_cat = base.groupBy(card, category, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(exact_units(amt)).alias("_s"),
        F.max("_us").alias("_max"),
    )
    cat_prior = Window.partitionBy(card, category).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_cat = per_cat.withColumn("_cat_prior", F.coalesce(F.sum("_n").over(cat_prior), F.lit(0)))
    per_chunk = per_cat.groupBy(card, "_chunk").agg(
        F.sum("_n").alias("_n_chunk"),
        F.sum("_s").alias("_s_chunk"),
        F.max("_max").alias("_max_chunk"),
        F.map_from_entries(F.collect_list(F.struct(category, "_cat_prior"))).alias("_cat_before"),
    )
    prior = Window.partitionBy(card).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return per_chunk.select(
        card,
        "_chunk",
        F.sum("_n_chunk").over(prior).alias("_n_before"),
        F.sum("_s_chunk").over(prior).alias("_s_before"),
        F.max("_max_chunk").over(prior).alias("_max_before"),
        "_cat_before",
    )
