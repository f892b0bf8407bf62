"""Whole texts reach Python workers in small batches, so that few copies are in memory at a time."""

from cardwatch.llm.shingle_sets import near_groups
from cardwatch.session import BATCH_CONF, TEXTS_AT_ONCE, small_text_batches


def test_text_operators_hand_over_small_batches(spark):
    docs, before = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string"), spark.conf.get(BATCH_CONF)
    try:
        spark.conf.set(BATCH_CONF, "10000")
        near_groups(docs, n=3, similarity=0.9)
        assert int(spark.conf.get(BATCH_CONF)) == TEXTS_AT_ONCE
        for given, want in (("0", TEXTS_AT_ONCE), ("50", 50)):
            spark.conf.set(BATCH_CONF, given)
            small_text_batches(spark)
            assert int(spark.conf.get(BATCH_CONF)) == want
    finally:
        spark.conf.set(BATCH_CONF, before)
