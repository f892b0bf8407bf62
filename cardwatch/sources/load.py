"""Raw lines → processed lines → the loaded ``transactions`` relation.

The conversion is a pure projection (rename, zip padding, narrow types).  Loading
keeps each distinct line once and applies the relation's constraints; every line
that breaks one goes to a quarantine with the names of the broken constraints,
and no line sharing its id with a different line is ever picked.

Shuffles: one aggregate on the line key (file, row number) with a map-side
combine, so a line copied millions of times collapses before the exchange; one
aggregate on ``trans_num`` to find reused ids, joined back (AQE turns it into a
broadcast when the reused-id set is small at run time and splits a hot id with
its skew-join handling otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.scalars import source_of
from cardwatch.sources.tables import card_txns

# Processed column order (the processed file schema), event time renamed.
PROCESSED_COLUMNS = [
    "file_name", "trans_num", "trans_ts", "cc_num", "merchant", "category", "amt", "first",
    "last", "gender", "street", "city", "state", "zip", "lat", "long", "city_pop", "job",
    "dob", "unix_time", "merch_lat", "merch_long", "is_fraud",
]

# Constraints of the transactions relation, in report order.
CONSTRAINTS = ["pk_unique", "not_null", "amt_positive", "is_fraud_binary", "zip_length"]

# Columns that must not be null in a loaded row (all but the line key).
_NOT_NULL = [c for c in PROCESSED_COLUMNS if c != "file_name"]


def padded_zip(zip_col) -> F.Column:
    """Left-pad zip codes shorter than 5 characters with '0'; longer ones stay whole."""
    z = F.col(zip_col) if isinstance(zip_col, str) else zip_col
    return F.when(F.length(z) < 5, F.lpad(z, 5, "0")).otherwise(z)


def convert_lines(raw: DataFrame, keep_row_no: bool = False) -> DataFrame:
    """Project raw lines into the processed typed form (no cleaning, one row per line)."""
    cols = [
        F.col("file_name"),
        F.col("trans_num"),
        F.col("trans_date_trans_time").cast("timestamp_ntz").alias("trans_ts"),
        F.col("cc_num").cast("long"),
        "merchant", "category",
        F.col("amt").cast("double"),
        "first", "last", "gender", "street", "city", "state",
        padded_zip("zip").alias("zip"),
        F.col("lat").cast("double"), F.col("long").cast("double"),
        F.col("city_pop").cast("int"),
        "job",
        F.col("dob").cast("date"),
        F.col("unix_time").cast("long"),
        F.col("merch_lat").cast("double"), F.col("merch_long").cast("double"),
        F.col("is_fraud").cast("tinyint"),
    ]
    if keep_row_no:
        cols = [F.col("row_no")] + cols
    return raw.select(*cols)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Each raw line once: copies share (file_name, row_no)."""
    return raw.dropDuplicates(["file_name", "row_no"])


def checked_lines(raw: DataFrame) -> DataFrame:
    """Distinct processed lines with ``source`` and the array of broken constraints."""
    any_null = F.lit(False)
    for c in _NOT_NULL:
        any_null = any_null | F.col(c).isNull()
    # Checked before copies are dropped, so that only columns which a job uses are shuffled.
    lines = distinct_lines(convert_lines(raw, keep_row_no=True).withColumn("_any_null", any_null))
    reused = (
        lines.groupBy("trans_num")
        .agg(F.count(F.lit(1)).alias("_lines_with_id"))
        .where(F.col("_lines_with_id") > 1)
        .select("trans_num", F.lit(True).alias("_reused"))
    )
    checks = [
        (F.col("_reused").isNotNull(), "pk_unique"),
        (F.col("_any_null"), "not_null"),
        (F.col("amt") <= 0, "amt_positive"),
        (~F.col("is_fraud").isin(0, 1), "is_fraud_binary"),
        (F.length("zip") > 5, "zip_length"),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]),
        lambda x: x.isNotNull(),
    )
    return (
        lines.join(reused, "trans_num", "left")
        .withColumn("source", source_of("file_name"))
        .withColumn("problems", problems)
        .drop("_reused", "_any_null")
    )


def split_loaded(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded transactions, quarantined lines) from :func:`checked_lines`."""
    loaded = checked.where(F.size("problems") == 0).select(
        "trans_num", "source", *[c for c in PROCESSED_COLUMNS if c not in ("file_name", "trans_num")]
    )
    quarantine = checked.where(F.size("problems") > 0)
    return loaded, quarantine


def transactions_from_raw(raw: DataFrame) -> DataFrame:
    """The transactions relation: one row per accepted trans_num, labelled by source."""
    return split_loaded(checked_lines(raw))[0]


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy plan of the loaded transactions over the raw line table in ``data_dir``."""
    return transactions_from_raw(card_txns(spark, data_dir))


def violation_counts(checked: DataFrame) -> DataFrame:
    """One row per constraint (also when 0): distinct lines breaking it."""
    counts = checked.select(
        *[F.count_if(F.array_contains("problems", name)).alias(name) for name in CONSTRAINTS]
    )
    stack = ", ".join(f"'{n}', `{n}`" for n in CONSTRAINTS)
    return counts.selectExpr(f"stack({len(CONSTRAINTS)}, {stack}) as (constraint_name, lines)")


def reconcile(checked: DataFrame) -> DataFrame:
    """Per source: distinct lines, loaded, quarantined and whether they add up."""
    return (
        checked.groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("distinct_lines"),
            F.count_if(F.size("problems") == 0).alias("loaded"),
            F.count_if(F.size("problems") > 0).alias("quarantined"),
        )
        .withColumn("ok", F.col("loaded") + F.col("quarantined") == F.col("distinct_lines"))
    )


# The loaded transactions in SQL (DuckDB dialect), used to cross-check the plan
# above; a common table expression named ``transactions`` over ``card_txns``.
TRANSACTIONS_SQL = """
lines AS (
    SELECT DISTINCT ON (file_name, row_no) * FROM card_txns
),
converted AS (
    SELECT file_name, trans_num, CAST(trans_date_trans_time AS TIMESTAMP) AS trans_ts, cc_num,
           merchant, category, amt, "first", "last", gender, street, city, state,
           CASE WHEN length(zip) < 5 THEN lpad(zip, 5, '0') ELSE zip END AS zip,
           lat, long, CAST(city_pop AS INTEGER) AS city_pop, job, dob, unix_time,
           merch_lat, merch_long, CAST(is_fraud AS TINYINT) AS is_fraud
    FROM lines
),
reused_ids AS (
    SELECT trans_num FROM converted GROUP BY trans_num HAVING count(*) > 1
),
transactions AS (
    SELECT trans_num,
           CASE WHEN starts_with(file_name, 'train') THEN 'train' ELSE 'test' END AS source,
           trans_ts, cc_num, merchant, category, amt, "first", "last", gender, street, city,
           state, zip, lat, long, city_pop, job, dob, unix_time, merch_lat, merch_long, is_fraud
    FROM converted
    WHERE trans_num NOT IN (SELECT trans_num FROM reused_ids)
      AND trans_num IS NOT NULL AND trans_ts IS NOT NULL AND cc_num IS NOT NULL
      AND merchant IS NOT NULL AND category IS NOT NULL AND amt IS NOT NULL
      AND "first" IS NOT NULL AND "last" IS NOT NULL AND gender IS NOT NULL
      AND street IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND zip IS NOT NULL
      AND lat IS NOT NULL AND long IS NOT NULL AND city_pop IS NOT NULL AND job IS NOT NULL
      AND dob IS NOT NULL AND unix_time IS NOT NULL AND merch_lat IS NOT NULL
      AND merch_long IS NOT NULL AND is_fraud IS NOT NULL
      AND amt > 0 AND is_fraud IN (0, 1) AND length(zip) <= 5
)
"""

LOAD_TRANSACTIONS_SQL = f"WITH {TRANSACTIONS_SQL} SELECT * FROM transactions"

CONSTRAINT_VIOLATIONS_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_name, row_no) * FROM card_txns),
ids AS (SELECT trans_num FROM lines GROUP BY trans_num HAVING count(*) > 1),
flags AS (
    SELECT trans_num IN (SELECT trans_num FROM ids) AS pk_unique,
           (trans_num IS NULL OR trans_date_trans_time IS NULL OR cc_num IS NULL
            OR merchant IS NULL OR category IS NULL OR amt IS NULL OR "first" IS NULL
            OR "last" IS NULL OR gender IS NULL OR street IS NULL OR city IS NULL
            OR state IS NULL OR zip IS NULL OR lat IS NULL OR long IS NULL
            OR city_pop IS NULL OR job IS NULL OR dob IS NULL OR unix_time IS NULL
            OR merch_lat IS NULL OR merch_long IS NULL OR is_fraud IS NULL) AS not_null,
           amt <= 0 AS amt_positive,
           is_fraud NOT IN (0, 1) AS is_fraud_binary,
           length(CASE WHEN length(zip) < 5 THEN lpad(zip, 5, '0') ELSE zip END) > 5 AS zip_length
    FROM lines
)
SELECT 'pk_unique' AS constraint_name, count_if(pk_unique) AS lines FROM flags
UNION ALL SELECT 'not_null', count_if(not_null) FROM flags
UNION ALL SELECT 'amt_positive', count_if(amt_positive) FROM flags
UNION ALL SELECT 'is_fraud_binary', count_if(is_fraud_binary) FROM flags
UNION ALL SELECT 'zip_length', count_if(zip_length) FROM flags
"""
