"""Tests for partitioned, clustered, external, non-Parquet and cross-filesystem target tables."""

import json
from collections import defaultdict
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tableferry import CopyOptions, Layout, Refused, RunFailed, copy_table, run_manifest
from tableferry.operators.layout import ROUND_TRIP_OPTIONS, repartition_for_layout
from tableferry.plans.targets import resolve_target_definition
from tableferry.sources.definitions import TableDefinition
from tests.compare import row_multiset
from tests.helpers import (
    CATALOG_CHANGES,
    FILE_CHANGES,
    SimulatedCrash,
    make_secondary_fs_folder,
    insert,
    find_leftover_paths,
    local_path,
    make_table,
    make_manifest,
    explain_plan,
    recording_jobs,
    restarted,
    collect_sorted_rows,
    session_settings,
)

BY_PART = Layout(partition_by=("part",))
DYNAMIC_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}


def partitions(warehouse, table):
    return sorted(
        row[0]
        for row in warehouse.spark.sql(
            f"SHOW PARTITIONS {warehouse.identifier(table)}"
        ).collect()
    )


def skewed_source(warehouse):
    """Create a skewed table of 40,000 rows in eight files: half with key ``hot``, the rest across 20 keys and null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 101 > 0 THEN concat('k', id % 40) END AS part"
    df = warehouse.spark.range(40_000, numPartitions=8).selectExpr(
        "id", "sha(string(id)) AS filler", key_expr
    )
    df.write.saveAsTable(warehouse.identifier("acme:src.skewed"))
    return "acme:src.skewed"


@pytest.mark.parametrize("external", [False, True], ids=["managed", "external"])
def test_truncate_drops_partitions_missing_from_source(warehouse, tmp_path, external):
    source = make_table(
        warehouse, "acme:src.t", "part string, id int", "('x', 1), (NULL, 2)"
    )
    folder = tmp_path / "own" if external else None
    target = make_table(
        warehouse,
        "acme:far.t",
        "id int, part string",
        "(8, 'x'), (9, 'y')",
        BY_PART,
        folder,
    )
    with session_settings(warehouse.spark, DYNAMIC_OVERWRITE):
        copy_table(warehouse, source, target, detect_schema=False)
    assert collect_sorted_rows(warehouse, target) == [(1, "x"), (2, None)]
    assert partitions(warehouse, target) == [
        "part=__HIVE_DEFAULT_PARTITION__",
        "part=x",
    ]
    assert not (local_path(warehouse.describe(target).folder) / "part=y").exists()


@pytest.mark.parametrize("disposition", ["truncate", "append"])
def test_special_partition_values_round_trip_and_are_filterable(warehouse, disposition):
    values = [
        "a/b",
        "a=b",
        "it's",
        "50%25",
        "a b",
        "$" + "{user.name}",
        "back\\slash",
        "NULL",
        "A:B",
        "_x",
        None,
    ]
    rows = [
        (row_id, value, "2024-03-10 02:30:00.5") for row_id, value in enumerate(values)
    ]
    source_df = warehouse.spark.createDataFrame(rows, "id int, part string, at string")
    source_df = source_df.withColumn("at", col("at").cast("timestamp_ntz"))
    source_df.write.saveAsTable(warehouse.identifier("acme:src.t"))
    layout = Layout(partition_by=("part", "at"))
    target = make_table(
        warehouse, "acme:near.t", "id int, part string, at timestamp_ntz", layout=layout
    )
    for _ in range(2):
        copy_table(
            warehouse,
            "acme:src.t",
            target,
            detect_schema=False,
            write_disposition=disposition,
        )
    assert row_multiset(warehouse.scan(target)) == row_multiset(
        source_df.union(source_df) if disposition == "append" else source_df
    )
    assert {
        row.id
        for row in warehouse.scan(target)
        .filter("part = 'a/b' OR part IS NULL")
        .collect()
    } == {0, 10}


@pytest.mark.parametrize(
    "data_type, value",
    [
        ("string", "''"),
        ("string", "'__HIVE_DEFAULT_PARTITION__'"),
        ("binary", "X''"),
        ("binary", "X'FF'"),
    ],
)
def test_unrepresentable_partition_value_fails_copy(warehouse, data_type, value):
    source = make_table(
        warehouse, "acme:src.t", f"id int, part {data_type}", f"(1, {value})"
    )
    target = make_table(
        warehouse, "acme:near.t", f"id int, part {data_type}", "(9, NULL)", BY_PART
    )
    with pytest.raises(RunFailed, match="field part holds a value"):
        copy_table(warehouse, source, target, detect_schema=False)
    assert collect_sorted_rows(warehouse, target) == [(9, None)]


def test_repeated_truncates_preserve_char_and_varchar_lengths(warehouse):
    source = make_table(
        warehouse, "acme:src.t", "code string, part string", "('abc', 'a')"
    )
    target = make_table(
        warehouse,
        "acme:far.t",
        "code varchar(3), part char(2)",
        "('old', 'a')",
        BY_PART,
    )
    original_definition = warehouse.describe(target)
    for disposition in ("truncate", "truncate", "append"):
        copy_table(
            warehouse,
            source,
            target,
            detect_schema=False,
            write_disposition=disposition,
        )
    assert (collect_sorted_rows(warehouse, target), warehouse.describe(target)) == (
        [("abc", "a ")] * 2,
        original_definition,
    )


@pytest.mark.parametrize("text_format", ["json", "csv"])
def test_text_formats_preserve_microseconds_and_whitespace(warehouse, text_format):
    ddl = "t timestamp, w timestamp_ntz, s string"
    timestamp = "'2024-01-01 00:00:00.000001'"
    source = make_table(
        warehouse,
        "acme:src.t",
        ddl,
        f"(TIMESTAMP {timestamp}, TIMESTAMP_NTZ {timestamp}, ' a ')",
    )
    warehouse.spark.sql(
        f"CREATE TABLE {warehouse.identifier('acme:near.t')} ({ddl}) USING {text_format}"
    )
    copy_table(warehouse, source, "acme:near.t")
    assert collect_sorted_rows(warehouse, "acme:near.t") == collect_sorted_rows(
        warehouse, source
    )


def test_rejects_streaming_file_sink_target(warehouse, tmp_path):
    source = make_table(warehouse, "acme:src.t", "n int", "(1)")
    stream = warehouse.spark.readStream.table(
        warehouse.identifier(source)
    ).writeStream.trigger(availableNow=True)
    stream.toTable(
        warehouse.identifier("acme:far.t"), checkpointLocation=str(tmp_path / "stream")
    ).awaitTermination()
    with pytest.raises(Refused, match="unsupported_target"):
        copy_table(warehouse, source, "acme:far.t", write_disposition="append")


def test_append_moves_no_files_if_any_partition_is_on_another_filesystem(warehouse):
    source = make_table(
        warehouse, "acme:src.t", "id int, part string", "(1, 'x'), (2, 'y')"
    )
    target = make_table(
        warehouse, "acme:far.t", "id int, part string", "(8, 'x'), (9, 'y')", BY_PART
    )
    identifier = warehouse.identifier(target)
    warehouse.spark.sql(
        f"ALTER TABLE {identifier} PARTITION (part = 'y') SET LOCATION '{make_secondary_fs_folder()}'"
    )
    with pytest.raises(RunFailed, match="not on the file system"):
        copy_table(warehouse, source, target, write_disposition="append")
    assert warehouse.scan(target, refresh=True).filter("part = 'x'").collect() == [
        (8, "x")
    ]


def test_append_writes_to_custom_partition_location(warehouse, tmp_path):
    location = f"{tmp_path}/x"
    source = make_table(
        warehouse, "acme:src.t", "id int, part string", "(1, 'x'), (2, 'y')"
    )
    target = make_table(warehouse, "acme:far.t", "id int, part string", layout=BY_PART)
    warehouse.spark.sql(
        f"ALTER TABLE {warehouse.identifier(target)} ADD PARTITION (part = 'x') LOCATION '{location}'"
    )
    copy_table(warehouse, source, target, write_disposition="append")
    assert collect_sorted_rows(warehouse, target) == [(1, "x"), (2, "y")]
    assert len(warehouse.files.find(location, "part-*")) == 1


@pytest.mark.parametrize(
    "ddl, kept",
    [
        ("part string, extra int", BY_PART),
        ("PART string, extra int", Layout(partition_by=("PART",))),
        ("part int, extra int", Layout()),
    ],
)
def test_schema_detection_preserves_partitioning_if_column_is_compatible(
    warehouse, ddl, kept
):
    source = make_table(warehouse, "acme:src.t", ddl, "(NULL, 1)")
    target = make_table(
        warehouse, "acme:far.t", "id int, part string", "(9, 'y')", BY_PART
    )
    copy_table(warehouse, source, target)
    assert warehouse.describe(target).layout == kept
    assert warehouse.scan(target).select("part", "extra").collect() == [(None, 1)]


def test_new_target_does_not_inherit_source_partitioning(warehouse):
    source = make_table(
        warehouse, "acme:src.t", "id int, part string", "(1, '007'), (2, NULL)", BY_PART
    )
    copy_table(warehouse, source, "acme:far.t")
    assert warehouse.describe("acme:far.t").layout == Layout()
    assert collect_sorted_rows(warehouse, "acme:far.t") == [(1, "007"), (2, None)]


def test_default_layout_does_not_shuffle(spark):
    assert "Exchange" not in explain_plan(
        repartition_for_layout(spark.range(10), Layout())
    )


@pytest.mark.parametrize(
    "layout",
    [BY_PART, Layout(bucket_by=("part",), buckets=16), Layout(cluster_by=("part",))],
    ids=str,
)
def test_hot_key_is_written_by_multiple_tasks_and_rare_key_by_one(warehouse, layout):
    source = skewed_source(warehouse)
    target = make_table(
        warehouse, "acme:near.t", "id bigint, filler string, part string", layout=layout
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.shuffle.partitions": 64,
    }
    with session_settings(
        warehouse.spark, small_partition_conf | {"spark.sql.files.minPartitionNum": 8}
    ):
        copy_table(warehouse, source, target, detect_schema=False)
    target_df = warehouse.scan(target).select("part", "_metadata.file_path")
    files_per_key = dict(
        target_df.groupBy("part").agg(count_distinct("file_path")).collect()
    )
    assert target_df.count() == 40_000
    assert files_per_key["hot"] >= 4
    assert sorted(files_per_key.values())[len(files_per_key) // 2] == 1


@pytest.mark.parametrize(
    "target", ["acme:near.t", "acme:far.t"], ids=["direct", "staged"]
)
@pytest.mark.parametrize(
    "ddl, layout, shuffles",
    [
        ("id bigint, PART string", Layout(partition_by=("PART",)), 0),
        (
            "id int, part string",
            Layout(partition_by=("part",), bucket_by=("id",), buckets=4),
            0,
        ),
        ("id bigint, part string", Layout(bucket_by=("id",), buckets=4), 1),
        ("id int, part string", Layout(bucket_by=("id",), buckets=3), 1),
    ],
    ids=["same partitions", "same buckets", "wider bucket key", "other buckets"],
)
def test_skips_shuffle_when_source_layout_matches_target(
    warehouse, target, ddl, layout, shuffles
):
    values = ", ".join(f"({row_id}, 'p{row_id % 3}')" for row_id in range(60))
    source_layout = Layout(partition_by=("part",), bucket_by=("id",), buckets=4)
    source = make_table(
        warehouse, "acme:src.t", "id int, part string", values, source_layout
    )
    make_table(warehouse, target, ddl, layout=layout)
    with recording_jobs(warehouse.spark) as stages_per_job:
        copy_table(warehouse, source, target, detect_schema=False)
    assert stages_per_job.count(2) == shuffles
    assert len(warehouse.scan(target).inputFiles()) <= len(
        warehouse.scan(source).inputFiles()
    )
    assert row_multiset(warehouse.scan(target)) == row_multiset(warehouse.scan(source))
    assert warehouse.scan(target).filter("id = 7").collect() == [(7, "p1")]


def test_skewed_source_bucket_is_read_by_multiple_tasks(warehouse):
    source_df = warehouse.spark.range(80, numPartitions=8).selectExpr(
        "id", "'hot' AS part"
    )
    source_df.write.bucketBy(2, "part").saveAsTable(warehouse.identifier("acme:src.t"))
    target = make_table(
        warehouse,
        "acme:near.t",
        "id bigint, part string",
        layout=Layout((), ("part",), 2),
    )
    with session_settings(warehouse.spark, {"spark.sql.files.minPartitionNum": 8}):
        copy_table(warehouse, "acme:src.t", target)
    assert len(warehouse.scan(target).inputFiles()) >= 4


def test_truncate_and_append_preserve_bucket_spec_and_row_assignment(warehouse):
    source = skewed_source(warehouse)
    layout = Layout(bucket_by=("part",), buckets=4, sort_by=("id",))
    target = make_table(
        warehouse, "acme:far.t", "id bigint, filler string, part string", layout=layout
    )
    run_manifest(
        warehouse,
        make_manifest(
            (source, target),
            (source, target, {"writeDisposition": "append"}),
            detectSchema=False,
        ),
    )
    counts_df = warehouse.scan(target).groupBy("part").count()
    assert warehouse.describe(target).layout == layout
    assert "Exchange" not in explain_plan(counts_df)
    assert row_multiset(counts_df) == row_multiset(
        warehouse.scan(source).groupBy("part").agg(2 * count("*"))
    )


def test_copy_preserves_cluster_by_and_sorts_rows_within_files(warehouse):
    source = skewed_source(warehouse)
    layout = Layout(cluster_by=("part",))
    target = make_table(
        warehouse, "acme:near.t", "id bigint, part string", layout=layout
    )
    for detect_schema in (True, False):
        copy_table(warehouse, source, target, detect_schema=detect_schema)
        assert warehouse.describe(target).layout == layout
    for file in warehouse.scan(target).inputFiles():
        keys = [
            row.part or ""
            for row in warehouse.spark.read.parquet(file).select("part").collect()
        ]
        assert keys == sorted(keys)


def test_external_table_keeps_location_when_schema_changes(warehouse, tmp_path):
    source = make_table(warehouse, "acme:src.t", "a bigint, b string", "(1, 'x')")
    target = make_table(
        warehouse, "acme:far.t", "a smallint", "(9)", folder=tmp_path / "own"
    )
    copy_table(warehouse, source, target)
    definition = warehouse.describe(target)
    assert (definition.external, local_path(definition.folder)) == (
        True,
        tmp_path / "own",
    )
    assert (
        collect_sorted_rows(warehouse, target)
        == warehouse.spark.read.parquet(definition.folder).collect()
        == [(1, "x")]
    )


@pytest.mark.parametrize(
    "target_folder",
    ["data/source", "data/source/inner", "data", "link", "data/x/../source"],
)
def test_rejects_target_path_overlapping_source(warehouse, tmp_path, target_folder):
    source = make_table(
        warehouse, "acme:src.t", "a int", "(1)", folder=tmp_path / "data/source"
    )
    (tmp_path / "link").symlink_to(tmp_path / "data/source")
    target = make_table(
        warehouse, "acme:far.t", "a int", folder=f"{tmp_path}/{target_folder}"
    )
    with pytest.raises(Refused, match="same_storage"):
        copy_table(warehouse, source, target)
    assert collect_sorted_rows(warehouse, source) == [(1,)]


def test_allows_sibling_target_path_sharing_source_name_prefix(warehouse, tmp_path):
    source = make_table(
        warehouse, "acme:src.t", "a int", "(1)", folder=tmp_path / "data"
    )
    copy_table(
        warehouse,
        source,
        make_table(warehouse, "acme:far.t", "a int", folder=tmp_path / "data2"),
    )
    assert collect_sorted_rows(warehouse, "acme:far.t") == [(1,)]


@pytest.mark.parametrize("what", ["root", "dataset", "staging", "journals"])
def test_rejects_target_overlapping_reserved_warehouse_paths(warehouse, what):
    folder = {
        "root": warehouse.root("eu"),
        "dataset": warehouse.dataset("acme:far").folder,
        "staging": warehouse.root("eu") + "/_staging/acme_import_eu",
        "journals": warehouse.state_dir,
    }[what]
    source = make_table(warehouse, "acme:src.t", "a int", "(1)")
    with pytest.raises(Refused, match="same_storage"):
        copy_table(
            warehouse,
            source,
            make_table(warehouse, "acme:far.t", "a int", folder=folder),
        )


def test_rejects_single_file_target(warehouse):
    source, other = (
        make_table(warehouse, f"acme:src.{name}", "a int", "(1)")
        for name in ("t", "other")
    )
    warehouse.attach_table("acme:far.t", warehouse.scan(other).inputFiles()[0])
    with pytest.raises(Refused, match="target_is_file"):
        copy_table(warehouse, source, "acme:far.t")


@pytest.mark.parametrize(
    "storage", ["USING orc", "USING json", "USING parquet LOCATION '{}'"]
)
@pytest.mark.parametrize(
    "layout", ["", "PARTITIONED BY (part) CLUSTERED BY (id) INTO 2 BUCKETS"]
)
def test_other_formats_and_filesystems_support_append_truncate_and_schema_change(
    warehouse, storage, layout
):
    source = make_table(
        warehouse, "acme:src.t", "part string, id int", "('x', 1), (NULL, 2)"
    )
    target = "acme:far.t"
    storage = storage.format(make_secondary_fs_folder())
    warehouse.spark.sql(
        f"CREATE TABLE {warehouse.identifier(target)} (id bigint, part string) {storage} {layout}"
    )
    insert(warehouse, target, "(9, 'y')")
    original_definition = warehouse.describe(target)

    copy_table(warehouse, source, target, write_disposition="append")
    assert collect_sorted_rows(warehouse, target) == [(1, "x"), (2, None), (9, "y")]
    with session_settings(warehouse.spark, DYNAMIC_OVERWRITE):
        copy_table(warehouse, source, target, detect_schema=False)
    assert (collect_sorted_rows(warehouse, target), warehouse.describe(target)) == (
        [(1, "x"), (2, None)],
        original_definition,
    )
    copy_table(warehouse, source, target)
    new_definition = warehouse.describe(target)
    assert (
        new_definition.layout == original_definition.layout
        and new_definition.schema["id"].dataType.simpleString() == "int"
    )
    assert collect_sorted_rows(warehouse, target) == (
        [(1, "x"), (2, None)] if layout else [("x", 1), (None, 2)]
    )
    assert (
        new_definition.format,
        new_definition.external,
        find_leftover_paths(warehouse),
    ) == (original_definition.format, original_definition.external, [])
    assert (
        (new_definition.folder == original_definition.folder)
        == warehouse.files.exists(original_definition.folder)
        == original_definition.external
    )


def test_custom_data_source_table_is_read_and_written_through_connector(
    warehouse, tmp_path
):
    ledger_path = str(tmp_path / "ledger.json")
    Path(ledger_path).write_text("[[9]]")

    class LedgerReader(DataSourceReader):
        def read(self, partition):
            return map(tuple, json.loads(Path(ledger_path).read_text()))

    class LedgerWriter(DataSourceWriter):
        def __init__(self, overwrite):
            self.overwrite = overwrite

        def write(self, rows):
            message = WriterCommitMessage()
            message.rows = list(map(list, rows))
            return message

        def commit(self, messages):
            existing_rows = (
                [] if self.overwrite else json.loads(Path(ledger_path).read_text())
            )
            Path(ledger_path).write_text(
                json.dumps(
                    existing_rows
                    + [row for message in messages for row in message.rows]
                )
            )

    class Ledger(DataSource):
        def schema(self):
            return "n bigint"

        def reader(self, schema):
            return LedgerReader()

        def writer(self, schema, overwrite):
            return LedgerWriter(overwrite)

    warehouse.spark.dataSource.register(Ledger)
    source = make_table(warehouse, "acme:src.t", "n int", "(1)")
    ledger = "acme:far.ledger"
    warehouse.spark.sql(f"CREATE TABLE {warehouse.identifier(ledger)} USING Ledger")

    copy_table(warehouse, source, ledger, write_disposition="append")
    copy_table(warehouse, ledger, "acme:near.t", live_source=True)
    copy_table(warehouse, source, ledger, detect_schema=False)
    assert (
        collect_sorted_rows(warehouse, "acme:near.t"),
        collect_sorted_rows(warehouse, ledger),
    ) == ([(1,), (9,)], [(1,)])
    with pytest.raises(Refused, match="hidden_settings"):
        copy_table(warehouse, source, ledger)

    with patch(
        "pyspark.sql.DataFrameWriter.insertInto", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        copy_table(warehouse, source, ledger, write_disposition="append", run_id="run")
    with pytest.raises(RunFailed, match="outcome is unknown"):
        copy_table(warehouse, source, ledger, write_disposition="append", run_id="run")
    assert collect_sorted_rows(warehouse, ledger) == [(1,)]


def test_partitioned_hive_table_allows_append_but_rejects_truncate(warehouse):
    make_table(warehouse, "acme:far.t", "id int, part int", layout=BY_PART)
    table = replace(warehouse.describe("acme:far.t"), format="hive")
    dataset = warehouse.dataset("acme:far")
    assert (
        resolve_target_definition(
            table.schema, "acme:far.t", table, dataset, CopyOptions("append")
        )
        == table
    )
    with pytest.raises(Refused, match="unsupported_target"):
        resolve_target_definition(
            table.schema, "acme:far.t", table, dataset, CopyOptions("truncate")
        )


def test_widening_partition_column_type_preserves_partitioning(warehouse):
    source = make_table(
        warehouse, "acme:src.t", "id int, part bigint", "(1, 5000000000)"
    )
    target = make_table(warehouse, "acme:near.t", "id int, part int", "(9, 9)", BY_PART)
    copy_table(warehouse, source, target)
    assert (
        warehouse.describe(target).layout,
        collect_sorted_rows(warehouse, target),
    ) == (BY_PART, [(1, 5_000_000_000)])


@pytest.mark.parametrize("text", [r"'a\nb'", "''"])
def test_copy_fails_when_csv_options_cannot_round_trip_string(warehouse, text):
    source = make_table(
        warehouse, "acme:src.t", "n int, s string", f"(1, {text}), (2, NULL)"
    )
    target = "acme:near.t"
    warehouse.spark.sql(
        f"CREATE TABLE {warehouse.identifier(target)} USING csv AS SELECT 9 AS n, 'old' AS s"
    )
    with pytest.raises(RunFailed, match="field s holds a value"):
        copy_table(warehouse, source, target, detect_schema=False)
    assert (collect_sorted_rows(warehouse, target), find_leftover_paths(warehouse)) == (
        [(9, "old")],
        [],
    )


def test_csv_round_trip_options_preserve_edge_case_strings(warehouse):
    values = [
        "a\nb",
        "a\r\nb",
        "\r",
        "",
        None,
        " ",
        "NULL",
        "\\N",
        '"',
        '\\"',
        "a,b",
        "#",
        "\x00",
        "\ufeffx",
    ]
    source_df = warehouse.spark.createDataFrame(
        list(enumerate(values)), "n int, s string"
    )
    source_df.write.saveAsTable(warehouse.identifier("acme:src.t"))
    warehouse.create_table(
        "acme:near.t",
        TableDefinition(
            source_df.schema, format="csv", options=ROUND_TRIP_OPTIONS["csv"]
        ),
    )
    copy_table(warehouse, "acme:src.t", "acme:near.t", detect_schema=False)
    assert collect_sorted_rows(restarted(warehouse), "acme:near.t") == list(
        enumerate(values)
    )


@pytest.mark.parametrize("layout", [Layout(), BY_PART], ids=["plain", "partitioned"])
def test_truncate_moves_new_files_once_and_never_moves_old_files(warehouse, layout):
    source = make_table(
        warehouse, "acme:src.t", "id int, part string", "(1, 'x'), (2, 'y')"
    )
    target = make_table(
        warehouse, "acme:far.t", "id int, part string", "(8, 'x'), (9, 'z')", layout
    )
    paths_by_file = defaultdict(set)

    def list_file_names():
        return [local_path(file).name for file in warehouse.scan(target).inputFiles()]

    def track_file_paths(operation):
        def wrapper(*args):
            for file in local_path(warehouse.root("eu")).rglob("part-*"):
                paths_by_file[file.name, file.stat().st_ino].add(file)
            return operation(*args)

        return wrapper

    old_file_names = list_file_names()
    for obj, methods in ((warehouse.files, FILE_CHANGES), (warehouse, CATALOG_CHANGES)):
        for method in methods:
            setattr(obj, method, track_file_paths(getattr(obj, method)))
    copy_table(warehouse, source, target)
    move_counts = {name: len(paths) - 1 for (name, _), paths in paths_by_file.items()}
    assert move_counts == dict.fromkeys(old_file_names, 0) | dict.fromkeys(
        list_file_names(), 1
    )


def test_append_sql_statement_count_is_independent_of_partition_count(warehouse):
    def count_append_statements(num_partitions):
        values = ", ".join(f"({n}, 'p{n}')" for n in range(num_partitions))
        source = make_table(
            warehouse, f"acme:src.t{num_partitions}", "id int, part string", values
        )
        target = make_table(
            warehouse,
            f"acme:near.t{num_partitions}",
            "id int, part string",
            values,
            BY_PART,
        )
        with patch.object(warehouse.spark, "sql", wraps=warehouse.spark.sql) as sql_spy:
            copy_table(warehouse, source, target, write_disposition="append")
        return sql_spy.call_count

    assert count_append_statements(1) == count_append_statements(12)


def test_csv_truncate_on_another_filesystem_is_lossless_or_fails(warehouse):
    target = "acme:far.t"
    ddl = "note string, at timestamp_ntz"
    warehouse.spark.sql(
        f"CREATE TABLE {warehouse.identifier(target)} ({ddl}) USING csv LOCATION '{make_secondary_fs_folder()}'"
    )
    padded_source = make_table(
        warehouse,
        "acme:src.padded",
        ddl,
        "(' a ', TIMESTAMP_NTZ '2024-03-10 02:30:00.123456')",
    )
    copy_table(warehouse, padded_source, target)
    assert collect_sorted_rows(warehouse, target) == collect_sorted_rows(
        warehouse, padded_source
    )

    with pytest.raises(RunFailed, match="would change"):
        copy_table(
            warehouse,
            make_table(warehouse, "acme:src.broken", ddl, r"('a\nb', NULL)"),
            target,
        )
    assert collect_sorted_rows(warehouse, target) == collect_sorted_rows(
        warehouse, padded_source
    )
