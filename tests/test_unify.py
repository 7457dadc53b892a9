import pytest
from pyspark.sql.types import StructType

from recordlake.errors import SchemaError
from recordlake.operators import unify
from recordlake.operators.schemas import (
    SchemaMismatch,
    check_schema,
    describe_schema,
    require_schema,
)
from tests.builders import frame, values
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "other", ["a int", "a int, b string, c int", "b string, a int", "a long, b string"]
)
def test_union_strict_rejects_any_schema_mismatch(spark, other):
    with pytest.raises(SchemaError):
        unify.union_strict(
            [frame(spark, "a int, b string", []), frame(spark, other, [])]
        )


def test_union_diagonal_null_fills_missing_columns_and_keeps_first_seen_order(spark):
    union_df = unify.union_diagonal(
        [frame(spark, "a int", [(1,)]), frame(spark, "b string, a int", [("x", 2)])]
    )
    assert union_df.columns == ["a", "b"]
    assert_same_rows(union_df.collect(), [(1, None), (2, "x")])


def test_union_diagonal_rejects_type_mismatch(spark):
    with pytest.raises(SchemaError, match="block"):
        unify.union_diagonal(
            [frame(spark, "block long", []), frame(spark, "block string", [])]
        )


def test_union_matching_sources_reports_mismatched_columns(spark):
    schemas = {
        1: "a long, b int",
        2: "a int, b int",
        3: "a int, b int",
        4: "a int, extra int, b int",
    }
    sources = {
        key: frame(spark, schema, [{"a": key}]) for key, schema in schemas.items()
    }
    union_df, mismatches = unify.union_matching_sources(sources, 2, "source")
    assert sorted(values(union_df, "source")) == [2, 3]
    assert mismatches == {1: ["a"], 4: ["extra"]}


def test_schema_diff_reports_missing_column_as_mismatch(spark):
    sources = {
        "x": frame(spark, "b int, a int, c int", []),
        "y": frame(spark, "a int, b long", []),
    }
    expected = [
        ("a", "int", "int", True),
        ("b", "int", "bigint", False),
        ("c", "int", None, False),
    ]
    assert unify.schema_diff(sources).collect() == expected


@pytest.mark.parametrize(
    "sources, expected",
    [
        ([2] * 10 + [3], [f"002-{n:02}" for n in range(10)] + ["003-10"]),
        ([2] * 10, [f"002-{n}" for n in range(10)]),
        ([], []),
    ],
)
def test_record_ids_are_sequential_across_sources_and_padded_to_max_width(
    either_spark, sources, expected
):
    rows = [(source, (n % 10 - 3) * 200_000) for n, source in enumerate(sources)]
    df = frame(either_spark, "source int, position long", reversed(rows)).repartition(3)
    result_df = unify.with_record_id(df, "source", ["position"])
    assert sorted(result_df.collect()) == [
        (record_id, *row) for record_id, row in zip(expected, rows)
    ]


def test_check_schema_allows_extra_columns_unless_strict(spark):
    df = frame(spark, "a int, b string, extra int", [])
    assert check_schema(df, StructType.fromDDL("a int, b string")) == []
    assert check_schema(
        df, StructType.fromDDL("a string, b string, c int"), strict=True
    ) == [
        SchemaMismatch("a", "string", "int"),
        SchemaMismatch("c", "int", None),
        SchemaMismatch("extra", None, "int"),
    ]
    with pytest.raises(SchemaError, match="c should be int but is absent"):
        require_schema(df, StructType.fromDDL("c int"))


def test_describe_schema_sorts_by_type(spark):
    schema_df = describe_schema(
        spark, frame(spark, "s string, d double, n long", []).schema
    )
    assert schema_df.collect() == [("n", "bigint"), ("d", "double"), ("s", "string")]
