"""Jobs on tables in several part files below a URI, and jobs that record what they did."""

import os

import pytest

from cardwatch.plans import evaluation, features


@pytest.fixture(scope="module")
def parted(spark, sf001, tmp_path_factory):
    """The log and request tables again, as folders of part files."""
    folder = tmp_path_factory.mktemp("parted")
    for name in ("scoring_log", "txn_requests"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    return f"file://{folder}"


def test_a_second_final_evaluation_is_refused(spark, sf001, tmp_path):
    spark.read.parquet(os.path.join(sf001, "card_txns.parquet")).write.parquet(f"{tmp_path}/own/card_txns.parquet")
    for name in ("txn_scores", "model_versions"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), tmp_path / "own" / f"{name}.parquet")
    own = f"{tmp_path}/own"
    first = evaluation.final_evaluation(spark, own).collect()
    with pytest.raises(RuntimeError, match="evaluated on test before"):
        evaluation.final_evaluation(spark, own)
    assert sorted(map(str, evaluation.final_evaluation(spark, own, force=True).collect())) == sorted(map(str, first))


def test_features_do_not_depend_on_the_order_of_lines(spark, sf001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf001, "card_txns.parquet"))
    lines.repartition(7, "merchant").sortWithinPartitions("amt").write.parquet(f"{tmp_path}/card_txns.parquet")
    assert sorted(map(str, features.card_windows(spark, str(tmp_path)).collect())) == sorted(map(str, features.card_windows(spark, sf001).collect()))
