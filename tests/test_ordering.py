import random
from itertools import accumulate

from pyspark.sql.functions import desc, isnull, lit

from recordlake.operators import groups, ordering, skew
from tests.builders import single_column_frame, frame, values
from tests.comparison import assert_same_rows


def skewed_rows(n=90):
    """Return (group, unique position, weight) rows, with about a third under a null key and some singleton groups."""
    rng = random.Random(1)
    return [
        (rng.choice([None, "a", f"lone{i}"]), i * 7 % n, rng.randrange(5))
        for i in range(n)
    ]


def group_and_sort_rows(rows):
    keys = {row[0] for row in rows}
    return [
        sorted((row for row in rows if row[0] == key), key=lambda row: row[1])
        for key in keys
    ]


def test_row_index_is_contiguous_and_follows_sort_order(either_spark):
    words = [f"w{n * 37 % 100}" for n in range(100)]
    indexed_df = ordering.with_row_index(
        single_column_frame(either_spark, "string", words).repartition(5),
        [desc("v")],
        start=1,
    )
    assert indexed_df.collect() == [
        (word, n) for n, word in enumerate(sorted(words, reverse=True), start=1)
    ]


def test_row_index_handles_empty_input(spark):
    assert (
        ordering.with_row_index(single_column_frame(spark, "int", []), ["v"]).collect()
        == []
    )


def test_top_rows_with_and_without_a_limit(spark):
    df = frame(spark, "a int, b int", [(1, 1), (2, 2), (2, 1)])
    order_by = [desc("a"), "b"]
    assert ordering.top_rows(df, order_by).collect() == [(2, 1), (2, 2), (1, 1)]
    assert ordering.top_rows(df, order_by, 2, "place").collect() == [
        (2, 1, 1),
        (2, 2, 2),
    ]
    assert values(ordering.top_rows(df, order_by, place="place"), "place") == [1, 2, 3]


def test_running_totals(either_spark):
    rows = skewed_rows()
    expected = [
        (*row, running_total, sum(member[2] for member in group))
        for group in group_and_sort_rows(rows)
        for row, running_total in zip(group, accumulate(member[2] for member in group))
    ]
    totals_df = ordering.with_running_totals(
        frame(either_spark, "k string, at int, w int", rows), ["k"], ["at"], ["w"]
    )
    assert_same_rows(
        totals_df.select("k", "at", "w", "running_w", "total_w").collect(), expected
    )


def test_row_number_and_top_n_per_group(either_spark):
    rows = skewed_rows()
    df = frame(either_spark, "k string, at int, w int", rows)
    expected = [
        (*row, rank)
        for group in group_and_sort_rows(rows)
        for rank, row in enumerate(group, start=1)
    ]
    assert_same_rows(
        ordering.with_group_row_number(df, ["k"], ["at"], "place").collect(), expected
    )
    assert_same_rows(
        groups.top_per_group(df, ["k"], ["at"], 3).collect(),
        [r for r in expected if r[3] <= 3],
    )


def routes_taken(df):
    tag_small, tag_hot = (
        lambda part, name=name: part.withColumn("route", lit(name))
        for name in ("small", "hot")
    )
    return skew.transform_with_skew_split(df, ["k"], tag_small, tag_hot)


def test_only_skewed_group_uses_hot_key_path(spark):
    df = spark.range(600_000).selectExpr("IF(id % 3 = 0, NULL, id DIV 50) AS k")
    counts_df = routes_taken(df).groupBy(isnull("k"), "route").count()
    assert_same_rows(
        counts_df.collect(), [(True, "hot", 200_000), (False, "small", 400_000)]
    )


def test_all_rows_use_hot_key_path_when_hot_keys_exceed_limit(crowded_spark):
    df = crowded_spark.range(20_001).selectExpr("id DIV 10 AS k")
    assert routes_taken(df).groupBy("route").count().collect() == [("hot", 20_001)]
