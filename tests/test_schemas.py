from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql.types import DataType, StructType

from tableferry import RowRejected
from tableferry.functions.conform import conform_to_schema, naming_rejected_field
from tableferry.functions.schemas import (
    normalize_type,
    mark_required,
    find_schema_mismatches,
    get_required_paths,
    can_widen,
)
from tests.helpers import explain_plan, session_settings

pytestmark = pytest.mark.usefixtures("spark")

ddl = StructType.fromDDL


@pytest.mark.parametrize(
    "source, target",
    [
        ("tinyint", "smallint"),
        ("smallint", "float"),
        ("int", "bigint"),
        ("int", "double"),
        ("int", "decimal(12,2)"),
        ("bigint", "decimal(38,9)"),
        ("float", "double"),
        ("decimal(18,3)", "decimal(38,9)"),
        ("string", "varchar(5)"),
        ("void", "array<int>"),
    ],
)
def test_allows_lossless_type_widening(source, target):
    assert can_widen(DataType.fromDDL(source), DataType.fromDDL(target))


@pytest.mark.parametrize(
    "source, target",
    [
        ("int", "smallint"),
        ("int", "float"),
        ("bigint", "double"),
        ("int", "decimal(11,2)"),
        ("double", "float"),
        ("double", "decimal(38,9)"),
        ("decimal(18,3)", "double"),
        ("decimal(18,3)", "decimal(38,2)"),
        ("decimal(18,3)", "decimal(18,4)"),
        ("int", "string"),
        ("string", "binary"),
        ("timestamp", "timestamp_ntz"),
        ("timestamp_ntz", "date"),
    ],
)
def test_rejects_potentially_lossy_casts(source, target):
    assert not can_widen(DataType.fromDDL(source), DataType.fromDDL(target))


@pytest.mark.parametrize(
    "source, target, faulty",
    [
        ("a int, b int", "B bigint, A int, c string", []),
        ("a int, b int", "a int", ["b"]),
        ("a int", "a int, b int NOT NULL", ["b"]),
        ("a int", "a int NOT NULL", []),
        ("a int", "a int, s struct<x: int NOT NULL>", []),
        ("s struct<x: int>", "s struct<x: int, y: int NOT NULL>", ["s.y"]),
        (
            "l array<struct<m: array<struct<x: int, y: int>>>>",
            "l array<struct<m: array<struct<x: int>>>>",
            ["l.m.y"],
        ),
        (
            "m map<bigint, struct<x: bigint>>",
            "m map<int, struct<x: int>>",
            ["m.key", "m.value.x"],
        ),
        ("a array<string>, b string", "a string, b array<string>", ["a", "b"]),
        ("a int, A int", "a int", ["A"]),
    ],
)
def test_schema_mismatches_report_field_paths(source, target, faulty):
    assert [
        mismatch.field_path
        for mismatch in find_schema_mismatches(ddl(source), ddl(target))
    ] == faulty


def test_normalize_type_keeps_only_field_names_order_and_types():
    source = ddl(
        "b int NOT NULL COMMENT 'x', a array<struct<v: varchar(3) NOT NULL COMMENT 'y'>>"
    )
    assert normalize_type(source) == ddl("b int, a array<struct<v: string>>")


def test_nullability_round_trips_through_required_paths():
    schema = ddl(
        "`a.b` int NOT NULL, a struct<b: int>, m map<int, array<struct<x: int NOT NULL>>>"
    )
    assert get_required_paths(schema) == ["`a.b`", "m.value.x"]
    assert mark_required(normalize_type(schema), get_required_paths(schema)) == schema


def test_conform_is_noop_for_matching_schema(spark):
    df = spark.sql("SELECT 1 AS a, array(named_struct('x', 1)) AS l")
    assert (
        conform_to_schema(df, ddl("a int COMMENT 'note', l array<struct<x: int>>"))
        is df
    )


def test_conform_distinguishes_null_from_empty_at_every_nesting_level(spark):
    df = spark.sql(
        """SELECT * FROM VALUES (1, NULL), (2, array()), (3, array(NULL, named_struct('x', NULL, 'y', NULL))),
                                (4, array(named_struct('x', 7, 'y', 8))) AS t (id, l)"""
    )
    conformed_df = conform_to_schema(
        df, ddl("L array<struct<y: bigint, z: string, X: decimal(12,1)>>, id int")
    )
    assert "Exchange" not in explain_plan(conformed_df)
    assert [row.L for row in conformed_df.orderBy("id").collect()] == [
        None,
        [],
        [None, Row(y=None, z=None, X=None)],
        [Row(y=8, z=None, X=Decimal("7.0"))],
    ]


def test_conform_recurses_into_maps(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (map(1, named_struct('x', 2), 3, NULL)), (NULL) AS t (m)"
    )
    conformed_df = conform_to_schema(
        df, ddl("m map<bigint, struct<n: int, x: bigint>>")
    )
    assert [row.m for row in conformed_df.collect()] == [
        {1: Row(n=None, x=2), 3: None},
        None,
    ]


def test_conform_ignores_column_case_in_case_sensitive_session(spark):
    with session_settings(spark, {"spark.sql.caseSensitive": True}):
        assert conform_to_schema(
            spark.sql("SELECT 1 AS a, 2 AS `b.c`"), ddl("`B.C` int, A int")
        ).first() == (2, 1)


@pytest.mark.parametrize(
    "value, rejected",
    [
        ("NULL", False),
        ("array()", False),
        ("array(NULL)", False),
        ("array(named_struct('x', ''))", False),
        ("array(named_struct('x', 'a'), named_struct('x', NULL))", True),
    ],
)
def test_required_field_is_enforced_when_parent_struct_is_not_null(
    spark, value, rejected
):
    df = spark.range(1).selectExpr(f"CAST({value} AS array<struct<x: string>>) AS l")
    conformed_df = conform_to_schema(df, ddl("l array<struct<x: string NOT NULL>>"))
    if not rejected:
        assert conformed_df.collect() == df.collect()
        return
    with pytest.raises(RowRejected) as exc_info, naming_rejected_field():
        conformed_df.collect()
    assert exc_info.value.field_path == "l.x"
