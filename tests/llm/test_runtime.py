import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom.llm import bloom
from orderloom.llm.__main__ import main
from orderloom.llm.runtime import passing_store, store


@pytest.mark.parametrize(("max_words", "false_share"), [(1 << 22, 0.01), (4, 1)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, false_share
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    keys = np.array(spark.range(20_000).select(F.xxhash64("id")).toArrow()[0])
    bloom_filter = bloom.broadcast_bloom_filter(
        spark.range(10_000).select(F.xxhash64("id"))
    ).value
    assert (
        len(bloom_filter.words) <= max_words
        and bloom_filter.may_hold(keys[:10_000]).all()
    )
    assert bloom_filter.may_hold(keys[10_000:]).mean() <= false_share


def test_checkpoints_use_checkpoint_dir_and_temporary_ones_are_deleted(spark):
    with passing_store() as store_temporary:
        temporary_df = store_temporary(spark.range(3))
        stored_df = store(temporary_df)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stored_df.inputFiles()
    )
    assert stored_df.count() == 3
    with pytest.raises(PySparkException):
        spark.read.parquet(*temporary_df.inputFiles())


def test_job_runs_from_command_line(spark, sample_shop, sample_documents, tmp_path):
    main(
        ["balanced_shards", "--data", sample_shop, "--output", str(tmp_path / "shards")]
    )
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(sample_documents)
