"""Access to the input tables: one Parquet data set per table below a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw transaction columns in file order (the unnamed index column is kept as
# row_no; file_name says which raw file a line came from).
RAW_COLUMNS = [
    "trans_date_trans_time", "cc_num", "merchant", "category", "amt", "first", "last",
    "gender", "street", "city", "state", "zip", "lat", "long", "city_pop", "job", "dob",
    "trans_num", "unix_time", "merch_lat", "merch_long", "is_fraud",
]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")
