"""Jobs that write several tables work through their input once for all of them."""

import pytest

from cardwatch.plans import features


@pytest.mark.parametrize("module, source, job, times", [(features, "transactions", features.build_features, 1)])
def test_input_is_not_read_again_for_each_output(spark, sf001, monkeypatch, module, source, job, times):
    """Lines are read once more where their ids are counted."""
    read, rows = spark.sparkContext.accumulator(0), getattr(module, source)(spark, sf001)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    n_rows = rows.count()
    monkeypatch.setattr(module, source, lambda *_: rows.mapInArrow(counted, rows.schema))
    job(spark, sf001).count()
    assert read.value == times * n_rows
