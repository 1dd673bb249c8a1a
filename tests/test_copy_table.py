"""Tests for single-table copies: data fidelity, schema handling and target state after a failure."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import Vectors

from tableferry import Refused, RowRejected, RunFailed, copy_table, export_table
from tableferry.functions.schemas import get_required_paths
from tests.compare import row_multiset
from tests.helpers import (
    find_leftover_paths,
    listed_tables,
    local_path,
    make_table,
    make_warehouse,
    explain_plan,
    collect_sorted_rows,
    session_settings,
)

both_routes = pytest.mark.parametrize(
    "target", ["acme:near.t", "acme:far.t"], ids=["direct", "staged"]
)

SCALARS = """
    i bigint, f double, r float, n decimal(38,9), b boolean, s string, y binary, d date, w timestamp_ntz, t timestamp
"""
SCALAR_VALUES = r"""
    (9223372036854775807, double('NaN'), float('-0.0'), 99999999999999999999999999999.999999999, true, '', X'',
     DATE '0001-01-01', TIMESTAMP_NTZ '0001-01-01 00:00:00.000001', TIMESTAMP '0001-01-01 00:00:00.000001Z'),
    (-9223372036854775808, double('-Infinity'), float('NaN'), -0.000000001, false, 'NULL', X'00FF80',
     DATE '9999-12-31', TIMESTAMP_NTZ '9999-12-31 23:59:59.999999', TIMESTAMP '9999-12-31 23:59:59.999999Z'),
    (0, double('-0.0'), float(0), 0, NULL, 'e\u0301 \u00e9 漢\n\u0000"', NULL,
     DATE '1582-10-10', TIMESTAMP_NTZ '2024-03-10 02:30:00', TIMESTAMP '1582-10-10 12:00:00Z'),
    (NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL),
    (NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL)
"""
NESTED = "who struct<name: string, geo: struct<lat: double>>, tags array<string>, attrs map<string, array<int>>"
NESTED_VALUES = """
    (NULL, NULL, NULL),
    (named_struct('name', NULL, 'geo', NULL), array(), map()),
    (named_struct('name', '', 'geo', named_struct('lat', NULL)), array('b', NULL, 'a', 'b'),
     map('k', NULL, 'j', array()))
"""


@both_routes
def test_preserves_scalar_types_in_non_utc_session(warehouse, target):
    source = make_table(warehouse, "acme:src.t", SCALARS, SCALAR_VALUES)
    with session_settings(
        warehouse.spark, {"spark.sql.session.timeZone": "America/New_York"}
    ):
        copy_table(warehouse, source, target)

    def read_for_comparison(table):
        return warehouse.scan(table).selectExpr(
            "* EXCEPT (d, w, t)", "string(d)", "string(w)", "unix_micros(t)"
        )

    assert warehouse.scan(target).schema == warehouse.scan(source).schema
    assert row_multiset(read_for_comparison(target)) == row_multiset(
        read_for_comparison(source)
    )


@both_routes
@pytest.mark.parametrize("declared", [True, False])
def test_preserves_nested_values(warehouse, target, declared):
    source = make_table(warehouse, "acme:src.t", NESTED, NESTED_VALUES)
    if declared:
        make_table(warehouse, target, NESTED)
    copy_table(warehouse, source, target, detect_schema=not declared)
    assert row_multiset(warehouse.scan(target)) == row_multiset(warehouse.scan(source))


@pytest.mark.parametrize("disposition", ["truncate", "append"])
def test_preserves_uncommon_types_and_special_characters_in_column_names(
    warehouse, disposition
):
    with session_settings(warehouse.spark, {"spark.sql.timeType.enabled": True}):
        source = make_table(
            warehouse,
            "acme:src.t",
            "`a.b` time(6), `c d` variant, `e``f` interval day to second, `é` string COLLATE UTF8_LCASE",
            """(TIME '23:59:59.999999', parse_json('{"k": [1]}'), INTERVAL '1 02:03:04.5' DAY TO SECOND, 'Aa')""",
        )
        copy_table(warehouse, source, "acme:far.t", write_disposition=disposition)
        source_df = warehouse.scan(source)
        target_df = warehouse.scan("acme:far.t")
        assert target_df.schema == source_df.schema
        assert row_multiset(target_df.selectExpr("string(struct(*))")) == row_multiset(
            source_df.selectExpr("string(struct(*))")
        )


@pytest.mark.parametrize("disposition", ["truncate", "append"])
def test_preserves_ml_vectors(warehouse, disposition):
    vector = Vectors.sparse(3, {1: 2.0})
    warehouse.spark.createDataFrame([(vector,)], ["v"]).write.saveAsTable(
        warehouse.identifier("acme:src.t")
    )
    for _ in range(2):
        copy_table(warehouse, "acme:src.t", "acme:far.t", write_disposition=disposition)
        assert warehouse.scan("acme:far.t").first().v == vector


@pytest.mark.parametrize(
    "detect, exists, disposition, columns, rows",
    [
        (True, False, "truncate", ["a", "b"], [(1, 2)]),
        (True, False, "append", ["a", "b"], [(1, 2)]),
        (True, True, "truncate", ["a", "b"], [(1, 2)]),
        (True, True, "append", ["B", "a", "c"], [(2, 1, None), (8, 9, "old")]),
        (False, True, "truncate", ["B", "a", "c"], [(2, 1, None)]),
        (False, True, "append", ["B", "a", "c"], [(2, 1, None), (8, 9, "old")]),
    ],
)
def test_write_modes(warehouse, detect, exists, disposition, columns, rows):
    source = make_table(warehouse, "acme:src.t", "a int, b int", "(1, 2)")
    target = "acme:far.t"
    if exists:
        make_table(warehouse, target, "B bigint, a int, c string", "(8, 9, 'old')")
    report = copy_table(
        warehouse, source, target, detect_schema=detect, write_disposition=disposition
    )
    assert (warehouse.scan(target).columns, collect_sorted_rows(warehouse, target)) == (
        columns,
        rows,
    )
    assert report.to_frame(warehouse.spark).collect() == [
        (1, source, target, disposition, detect, "us", "eu", True, "copied", 1)
    ]
    assert (listed_tables(warehouse, "acme:far"), find_leftover_paths(warehouse)) == (
        ["t"],
        [],
    )


@pytest.mark.parametrize("disposition", ["truncate", "append"])
def test_missing_target_is_not_created_without_schema_detection(warehouse, disposition):
    source = make_table(warehouse, "acme:src.t", "a int", "(1)")
    with pytest.raises(Refused, match="missing_target"):
        copy_table(
            warehouse,
            source,
            "acme:far.t",
            detect_schema=False,
            write_disposition=disposition,
        )
    assert listed_tables(warehouse, "acme:far") == []


@pytest.mark.parametrize(
    "ddl, field_path",
    [("a int", "b"), ("a smallint, b int", "a"), ("a int, b int, c int NOT NULL", "c")],
)
def test_rejects_incompatible_target_schema_regardless_of_data(
    warehouse, ddl, field_path
):
    source = make_table(warehouse, "acme:src.t", "a int, b int")
    target = make_table(warehouse, "acme:far.t", ddl)
    with pytest.raises(Refused, match="incompatible_schema") as exc_info:
        copy_table(warehouse, source, target, write_disposition="append")
    assert exc_info.value.field_path == field_path


def test_schema_detection_drops_not_null_and_comments_without_changing_source(
    warehouse,
):
    source = make_table(
        warehouse,
        "acme:src.t",
        "a int NOT NULL COMMENT 'key', s struct<x: int COMMENT 'x'>",
    )
    target = make_table(warehouse, "acme:far.t", "a int NOT NULL COMMENT 'old'")
    before = warehouse.describe(source)
    copy_table(warehouse, source, target)
    assert warehouse.describe(target).schema.toDDL() == "a INT,s STRUCT<x: INT>"
    assert warehouse.describe(source) == before


@both_routes
@pytest.mark.parametrize("disposition", ["truncate", "append"])
def test_null_in_required_field_fails_entire_copy(warehouse, target, disposition):
    source = make_table(warehouse, "acme:src.t", "a int, b int", "(1, 2), (NULL, 3)")
    make_table(warehouse, target, "a int NOT NULL, b int", "(8, 9)")
    with pytest.raises(RunFailed, match="field a is REQUIRED") as exc_info:
        copy_table(
            warehouse,
            source,
            target,
            detect_schema=False,
            write_disposition=disposition,
        )
    assert isinstance(exc_info.value.__cause__, RowRejected)
    assert (collect_sorted_rows(warehouse, target), find_leftover_paths(warehouse)) == (
        [(8, 9)],
        [],
    )


def test_enforces_char_and_varchar_lengths(warehouse):
    target = make_table(warehouse, "acme:near.t", "v varchar(3), s struct<c: char(3)>")
    valid = make_table(
        warehouse,
        "acme:src.fits",
        "v string, s struct<c: string>",
        "('abc', named_struct('c', 'a'))",
    )
    too_long = make_table(warehouse, "acme:src.long", "v string", "('abcd')")
    copy_table(warehouse, valid, target, write_disposition="append")
    with pytest.raises(RunFailed, match="field v holds text of more than 3"):
        copy_table(warehouse, too_long, target, write_disposition="append")
    assert collect_sorted_rows(warehouse, target) == [("abc", ("a  ",))]


@pytest.mark.parametrize(
    "note",
    ["owner_team", "docs_url"],
    ids=["plain property", "property that Spark hides"],
)
def test_truncate_preserves_declared_table_metadata(warehouse, note):
    source = make_table(warehouse, "acme:src.t", "a int", "(1)")
    target = "acme:far.t"
    identifier = warehouse.identifier(target)
    warehouse.spark.sql(
        f"""CREATE TABLE {identifier} (a bigint COMMENT 'key', b string DEFAULT 'x') USING parquet
            OPTIONS (compression 'gzip') COMMENT 'about'
            TBLPROPERTIES ('{note}' = 'kept', 'required.fields' = '["a"]')"""
    )
    before = warehouse.describe(target)
    copy_table(warehouse, source, target, detect_schema=False)
    after = warehouse.describe(target)
    assert vars(after) == vars(before) | {"folder": after.folder}
    assert (
        get_required_paths(after.schema),
        collect_sorted_rows(warehouse, target),
    ) == (["a"], [(1, None)])
    assert all(
        file.endswith(".gz.parquet") for file in warehouse.scan(target).inputFiles()
    )
    with session_settings(warehouse.spark, {"spark.sql.redaction.options.regex": "^$"}):
        assert warehouse.describe(target).properties[note] == "kept"


def test_rejects_schema_replacement_that_would_lose_redacted_property(warehouse):
    source = make_table(warehouse, "acme:src.t", "a int")
    target = make_table(warehouse, "acme:far.t", "b int")
    warehouse.spark.sql(
        f"ALTER TABLE {warehouse.identifier(target)} SET TBLPROPERTIES ('docs_url' = 'kept')"
    )
    with pytest.raises(Refused, match="hidden_settings"):
        copy_table(warehouse, source, target)


@both_routes
def test_corrupt_source_fails_even_with_ignore_corrupt_files(warehouse, target):
    source = make_table(warehouse, "acme:src.t", "a int", "(1)")
    make_table(warehouse, target, "a int", "(9)")
    # Add a deliberately corrupt Parquet file to the source.
    (local_path(warehouse.describe(source).folder) / "part-bad.parquet").write_text(
        "not Parquet"
    )
    with session_settings(
        warehouse.spark, {"spark.sql.files.ignoreCorruptFiles": True}
    ), pytest.raises(RunFailed):
        copy_table(warehouse, source, target)
    assert collect_sorted_rows(warehouse, target) == [(9,)]


def test_rejects_missing_source_directory_instead_of_truncating_target(
    warehouse, tmp_path
):
    source = make_table(warehouse, "acme:src.t", "a int", folder=tmp_path / "unmounted")
    with pytest.raises(Refused, match="missing_source"):
        copy_table(
            warehouse, source, make_table(warehouse, "acme:far.t", "a int", "(9)")
        )


@pytest.mark.parametrize(
    "setting, ddl", [("datetime", "day date"), ("int96", "at timestamp")]
)
def test_rejects_session_with_legacy_rebase_mode(warehouse, setting, ddl):
    source = make_table(warehouse, "acme:src.t", ddl)
    with session_settings(
        warehouse.spark, {f"spark.sql.parquet.{setting}RebaseModeInWrite": "LEGACY"}
    ):
        with pytest.raises(Refused, match="lossy_session"):
            copy_table(warehouse, source, "acme:far.t")


def test_rejects_session_that_truncates_timestamps_to_millis(warehouse):
    source = make_table(warehouse, "acme:src.t", "times array<timestamp>")
    with session_settings(
        warehouse.spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MILLIS"}
    ):
        with pytest.raises(Refused, match="lossy_session"):
            copy_table(warehouse, source, "acme:far.t")
        with pytest.raises(Refused, match="lossy_session"):
            export_table(warehouse, source, project="acme")


@both_routes
def test_empty_source_creates_truncates_or_preserves_target(warehouse, target):
    source = make_table(warehouse, "acme:src.t", "a int, s struct<x: int>")
    for suffix in ("_emptied", "_kept"):
        make_table(warehouse, target + suffix, "a int, s struct<x: int>", "(9, NULL)")
    copy_table(warehouse, source, target)
    copy_table(warehouse, source, target + "_emptied")
    copy_table(warehouse, source, target + "_kept", write_disposition="append")
    assert warehouse.scan(target).schema == warehouse.scan(source).schema
    assert [
        collect_sorted_rows(warehouse, target + suffix)
        for suffix in ("", "_emptied", "_kept")
    ] == [[], [], [(9, None)]]


@both_routes
def test_target_is_stored_in_dataset_location_and_survives_source_drop(
    warehouse, target
):
    source = make_table(warehouse, "acme:src.t", "a int", "(1), (1)")
    copy_table(warehouse, source, target)
    warehouse.drop_table(source)
    assert collect_sorted_rows(warehouse, target) == [(1,), (1,)]
    assert local_path(warehouse.describe(target).folder).is_relative_to(
        local_path(warehouse.root(warehouse.location_of(target)))
    )


def test_copies_rows_inserted_by_another_session(warehouse):
    source = make_table(warehouse, "acme:src.t", "a int", "(1)")
    assert collect_sorted_rows(warehouse, source) == [(1,)]
    warehouse.spark.newSession().sql(
        f"INSERT INTO {warehouse.identifier(source)} VALUES (2)"
    )
    copy_table(warehouse, source, "acme:far.t")
    assert collect_sorted_rows(warehouse, "acme:far.t") == [(1,), (2,)]


def test_accepts_spark_identifier_and_skips_staging_for_namespace_without_location(
    warehouse,
):
    namespace = f"{warehouse.namespace_prefix}plain"
    warehouse.spark.sql(f"CREATE NAMESPACE {namespace}")
    source = make_table(warehouse, "acme:src.t", "a int", "(1)")
    (outcome,) = copy_table(warehouse, source, f"spark_catalog.{namespace}.t").outcomes
    assert not outcome.copy.staged
    assert warehouse.spark.table(f"{namespace}.t").collect() == [(1,)]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.tuples(
            st.none() | st.integers(-9, 9),
            st.none() | st.text(max_size=4),
            st.none() | st.floats(),
        )
    ),
    order=st.permutations(["a int", "b string", "c double"]),
    dispositions=st.lists(
        st.sampled_from(["truncate", "append"]), min_size=1, max_size=3
    ),
)
def test_target_contains_source_rows_once_per_copy_since_last_truncate(
    spark, tmp_path_factory, rows, order, dispositions
):
    warehouse = make_warehouse(spark, tmp_path_factory.mktemp("sequence"))
    spark.createDataFrame(rows, "a int, b string, c double").write.saveAsTable(
        warehouse.identifier("acme:src.t")
    )
    target = make_table(warehouse, "acme:near.t", ", ".join(order))
    expected = []
    for disposition in dispositions:
        copy_table(
            warehouse,
            "acme:src.t",
            target,
            detect_schema=False,
            write_disposition=disposition,
        )
        expected = expected + rows if disposition == "append" else rows
    assert row_multiset(warehouse.scan(target).select("a", "b", "c")) == row_multiset(
        expected
    )


def test_append_updates_catalog_size_statistics(warehouse):
    source = make_table(warehouse, "acme:src.t", "a int", "(1)")
    target = make_table(warehouse, "acme:far.t", "a int", "(9)")
    warehouse.spark.sql(
        f"ANALYZE TABLE {warehouse.identifier(target)} COMPUTE STATISTICS"
    )
    copy_table(warehouse, source, target, write_disposition="append")
    size_bytes = sum(
        local_path(file).stat().st_size for file in warehouse.scan(target).inputFiles()
    )
    with session_settings(warehouse.spark, {"spark.sql.cbo.enabled": True}):
        assert f"Statistics(sizeInBytes={size_bytes}.0 B)" in explain_plan(
            warehouse.scan(target), "cost"
        )
