import pytest

from tableferry import Refused
from tableferry.audit import checksums, row_diff
from tableferry.audit.checksums import compare_checksums
from tableferry.audit.contents import (
    compute_table_stats,
    build_column_report,
    dataset_census,
    dataset_rows,
)
from tableferry.audit.datasets import audit_dataset
from tableferry.audit.profile import (
    compare_profiles,
    profile_columns,
    replica_profile_approx,
)
from tableferry.functions.frames import union_by_name
from tableferry.functions.threads import map_parallel
from tests.compare import assert_matches_sql, row_multiset, run_sql
from tests.helpers import make_table, explain_plan, data_dir_for_scale

EQUAL_VALUES = [
    ("double('NaN')", "double('NaN')"),
    ("double('-0.0')", "double(0)"),
    (
        "array(named_struct('x', float('-0.0')), NULL)",
        "array(named_struct('x', float(0)), NULL)",
    ),
    ("map('a', 1, 'b', NULL)", "map('b', NULL, 'a', 1)"),
    ("string(NULL)", "string(NULL)"),
]
DIFFERENT_VALUES = [
    ("''", "string(NULL)"),
    ("'a'", "'a '"),
    ("'\u00e9'", "'e\u0301'"),
    ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
    (
        "TIMESTAMP_NTZ '2024-01-01 00:00:00.000001'",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00'",
    ),
    ("array(1, 2)", "array(2, 1)"),
    ("array(1, NULL)", "array(NULL, 1)"),
    ("array(array(1), array(2))", "array(array(1, 2), array())"),
    ("CAST(array() AS array<int>)", "CAST(NULL AS array<int>)"),
    ("named_struct('x', int(NULL))", "CAST(NULL AS struct<x: int>)"),
    ("named_struct('x', 1, 'y', int(NULL))", "named_struct('x', int(NULL), 'y', 1)"),
    ("map('a', 1, 'b', 2)", "map('a', 2, 'b', 1)"),
]


@pytest.mark.parametrize(
    "query, sql",
    [
        (row_diff.replica_row_diff, row_diff.ROW_DIFF_SQL),
        (row_diff.replica_drift_by_release, row_diff.DRIFT_BY_RELEASE_SQL),
        (checksums.replica_checksums_by_release, checksums.RELEASE_SYNC_STATUS_SQL),
    ],
    ids=["row diff", "drift", "checksums"],
)
def test_replica_reports_match_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir, signed_zero=False)


@pytest.mark.parametrize("compare", [row_diff.drift, compare_checksums])
@pytest.mark.parametrize("left, right", EQUAL_VALUES + DIFFERENT_VALUES)
def test_value_equality_semantics(spark, compare, left, right):
    result = compare(
        spark.sql(f"SELECT {left} AS v"), spark.sql(f"SELECT {right} AS v")
    ).first()
    assert result.in_sync == ((left, right) in EQUAL_VALUES)


def test_counts_duplicates_and_detects_drift_despite_equal_row_counts(spark):
    source = spark.sql(
        "SELECT * FROM VALUES (1, 'a'), (1, 'a'), (1, 'b'), (NULL, 'c'), (2, 'd') AS t (`g.g`, v)"
    )
    replica = spark.sql(
        "SELECT * FROM VALUES (1, 'a'), (1, 'b'), (1, 'b'), (NULL, 'c'), (3, 'e') AS t (`g.g`, v)"
    )
    assert row_multiset(row_diff.row_diff(source, replica)) == row_multiset(
        [(1, "a", 2, 1), (1, "b", 1, 2), (2, "d", 1, 0), (3, "e", 0, 1)]
    )
    assert row_multiset(row_diff.drift(source, replica, ["g.g"])) == row_multiset(
        [
            (1, 3, 3, 1, 1, False),
            (None, 1, 1, 0, 0, True),
            (2, 1, 0, 1, 0, False),
            (3, 0, 1, 0, 1, False),
        ]
    )
    assert row_multiset(compare_checksums(source, replica, ["g.g"])) == row_multiset(
        [(1, 3, 3, False), (None, 1, 1, True), (2, 1, 0, False), (3, 0, 1, False)]
    )


def test_row_diff_normalizes_negative_zero(spark):
    df = spark.sql("SELECT double('-0.0') AS v")
    assert row_multiset(row_diff.row_diff(df, df.limit(0))) == row_multiset(
        [(0.0, 1, 0)]
    )


def test_two_empty_tables_are_in_sync(spark):
    empty_df = spark.range(0)
    assert row_diff.drift(empty_df, empty_df).first() == (0, 0, 0, 0, True)
    assert compare_checksums(empty_df, empty_df).first() == (0, 0, True)


@pytest.mark.parametrize(
    "compare", [row_diff.row_diff, compare_checksums, compare_profiles]
)
def test_rejects_schema_mismatch(spark, compare):
    with pytest.raises(Refused, match="schema_differs"):
        compare(spark.sql("SELECT 1 AS v"), spark.sql("SELECT 1L AS v"))


def test_row_diff_scans_each_table_once_and_shuffles_once(spark, data_dir):
    plan = explain_plan(row_diff.replica_row_diff(spark, data_dir))
    assert (
        plan.count(") Scan parquet"),
        plan.count(") Exchange"),
        "partial_count" in plan,
    ) == (2, 1, True)


def test_profile_estimates_are_close_to_exact_counts(spark):
    data_dir = data_dir_for_scale("sf0.1")
    profiles = replica_profile_approx(spark, data_dir).collect()
    assert len(profiles) == 11
    for side, table in (
        ("source", "indicator_values"),
        ("replica", "indicator_replica"),
    ):
        counts_expr = (
            "[count(*), count(*) - count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]"
        )
        (exact_counts,) = run_sql(
            rf'SELECT {counts_expr} AS "\0" FROM {table}', data_dir
        ).to_pylist()
        for profile in profiles:
            row_count, null_count, distinct_count = exact_counts[profile.column_name]
            assert (profile[f"{side}_rows"], profile[f"{side}_nulls"]) == (
                row_count,
                null_count,
            )
            assert profile[f"{side}_distinct"] == pytest.approx(
                distinct_count, rel=0.03, abs=1
            )


def test_profile_counts_follow_equality_semantics_for_edge_case_values(spark):
    df = spark.sql(
        """SELECT double(f) AS f, s, int(NULL) AS nothing
           FROM VALUES ('NaN', ''), ('NaN', 'a'), ('0.0', 'A'), ('-0.0', NULL), (NULL, 'a') AS t (f, s)"""
    )
    assert row_multiset(profile_columns(df)) == row_multiset(
        [("f", 5, 1, 2), ("s", 5, 1, 3), ("nothing", 5, 5, 0)]
    )
    assert row_multiset(profile_columns(df.limit(0))) == row_multiset(
        [(name, 0, 0, 0) for name in df.columns]
    )


def test_profile_counts_distinct_values_once_across_partitions(spark):
    df = spark.range(100_000, numPartitions=40).selectExpr("id % 500 AS v")
    assert profile_columns(df).collect() == [("v", 100_000, 0, 500)]


def test_null_counts_exclude_nan_empty_arrays_and_nested_nulls(warehouse):
    table = make_table(
        warehouse,
        "acme:src.t",
        "f double NOT NULL COMMENT 'note', l array<int>, s struct<x: int>",
        "(double('NaN'), array(), named_struct('x', NULL)), (1, NULL, NULL)",
    )
    assert compute_table_stats(warehouse.scan(table)).first() == (3, 2, 2)
    assert build_column_report(warehouse, table).collect() == [
        ("t", 1, "f", "double", True, "note", 0),
        ("t", 2, "l", "array", False, None, 1),
        ("t", 3, "s", "struct", False, None, 1),
    ]


def test_dataset_audit_reports_verdict_per_table(warehouse):
    for table, ddl, values in [
        ("src.same", "n int NOT NULL COMMENT 'note'", "(1), (1)"),
        ("far.same", "n int", "(1), (1)"),
        ("src.empty", "n int", ""),
        ("far.empty", "n int", ""),
        ("src.changed", "n int", "(1), (1), (2)"),
        ("far.changed", "n int", "(1), (3)"),
        ("src.reordered", "a int, b int", "(1, 1)"),
        ("far.reordered", "b int, a int", ""),
        ("src.left_behind", "n int", "(1)"),
        ("far.stray", "n int", ""),
    ]:
        make_table(warehouse, f"acme:{table}", ddl, values)
    warehouse.spark.sql(f"CREATE VIEW {warehouse.identifier('acme:src.v')} AS SELECT 1")
    assert sorted(audit_dataset(warehouse, "acme:src", "acme:far").collect()) == [
        ("changed", 3, 2, 2, 1, "rows_differ"),
        ("empty", 0, 0, 0, 0, "equal"),
        ("left_behind", 1, None, None, None, "source_only"),
        ("reordered", 1, 0, None, None, "schema_differs"),
        ("same", 2, 2, 0, 0, "equal"),
        ("stray", None, 0, None, None, "target_only"),
    ]


def test_audit_accepts_empty_datasets_and_rejects_missing_datasets(warehouse):
    assert audit_dataset(warehouse, "acme:src", "acme:far").count() == 0
    with pytest.raises(Refused, match="missing_dataset"):
        audit_dataset(warehouse, "acme:src", "acme:absent")


def test_audit_of_many_tables_writes_no_files(warehouse, monkeypatch):
    monkeypatch.delattr("tableferry.sources.folders.shared_folder")
    map_parallel(
        warehouse.spark,
        lambda n: make_table(warehouse, f"acme:src.t{n}", "n int"),
        range(60),
    )
    assert [
        row.verdict
        for row in audit_dataset(warehouse, "acme:src", "acme:far").collect()
    ] == ["source_only"] * 60


@pytest.mark.parametrize("read_back", [dataset_census, dataset_rows])
def test_dataset_with_only_a_view_returns_no_rows(warehouse, read_back):
    warehouse.spark.sql(f"CREATE VIEW {warehouse.identifier('acme:src.v')} AS SELECT 1")
    assert read_back(warehouse, "acme:src").select("table_name").collect() == []


def test_union_by_name_builds_shallow_plan_and_preserves_column_order(spark):
    union_df = union_by_name(spark.range(1).toDF(f"c{n // 16}") for n in range(64))
    depth = (
        max(
            line.find("Range")
            for line in union_df._jdf.queryExecution()
            .analyzed()
            .treeString()
            .splitlines()
        )
        // 3
    )
    assert union_df.columns == ["c0", "c1", "c2", "c3"] and depth <= 13
