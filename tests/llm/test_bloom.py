import pytest
from pyspark.sql.functions import xxhash64

from recordlake.llm import bloom


@pytest.mark.parametrize(
    "max_words, most_passing",
    [(bloom.MAX_WORDS, 1_020), (4, 20_000)],
    ids=["roomy", "full"],
)
def test_has_no_false_negatives(spark, monkeypatch, max_words, most_passing):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    bloom_filter = bloom.build_bloom_filter(spark.range(1_000).select(xxhash64("id")))
    matched_df = spark.range(20_000).filter(bloom_filter.may_hold(xxhash64("id")))
    assert len(bloom_filter.words) <= max_words
    assert (
        matched_df.filter("id < 1000").count()
        == 1_000
        <= matched_df.count()
        <= most_passing
    )
