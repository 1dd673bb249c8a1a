import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id, substring_index

from tableferry import Refused
from tableferry.dryrun import copy_plan, locations, preflight, validation, volume
from tableferry.dryrun.entries import resolve_table_copies
from tableferry.dryrun.manifest_files import read_manifests
from tableferry.plans.manifest import parse_manifest
from tests.compare import assert_matches_sql
from tests.helpers import explain_plan, session_settings

REPORTS = {
    validation.manifest_entry_validation: validation.ENTRY_VERDICTS_SQL,
    copy_plan.manifest_copy_plan: copy_plan.COPY_PLAN_SQL,
    copy_plan.manifest_write_conflicts: copy_plan.CONFLICTING_TARGETS_SQL,
    locations.manifest_location_check: locations.DATASET_OUTCOMES_SQL,
    preflight.schema_preflight: preflight.SCHEMA_OUTCOMES_SQL,
    volume.transfer_volume_by_route: volume.VOLUME_BY_ROUTE_SQL,
    volume.staging_area_volume: volume.VOLUME_BY_STAGING_AREA_SQL,
}
every_report = pytest.mark.parametrize(
    "report", REPORTS, ids=lambda report: report.__name__
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
SMALL_TASKS = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def write_listings(output_dir, data_dir, manifests=(), tables=(), datasets=()):
    """Write test listings as Parquet using the schemas in `data_dir`. Omitted fields are null."""
    listings = {
        "copy_manifests": manifests,
        "warehouse_tables": tables,
        "warehouse_datasets": datasets,
    }
    for name, records in listings.items():
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(list(records), schema),
            output_dir / f"{name}.parquet",
            row_group_size=2000,
        )
    return str(output_dir)


def listed_table(spec, *fields, **overrides):
    dataset, _, name = spec.rpartition(".")
    schema = [
        dict(zip(("field_path", "field_type", "field_mode"), field.split()))
        for field in fields
    ]
    identifiers = {"table_spec": spec, "dataset_spec": dataset, "table_name": name}
    return identifiers | {"table_type": "TABLE", "schema_fields": schema} | overrides


def entry(source, target, **options):
    return {"source_spec": source, "target_spec": target, **options}


@pytest.fixture(scope="module")
def messy_dir(data_dir, tmp_path_factory):
    """Generate random listings with assorted invalid values, using a small name pool to force collisions."""
    rng = random.Random(7)
    pick = rng.choice
    dataset_specs = ["p:a", "p:b", "p:A", "x.y:z-1:a", "p:unlisted", "p:wide"]
    datasets = [
        {"dataset_spec": spec, "dataset_location": pick(["US", "EU", "europe-west2"])}
        for spec in dataset_specs
        if spec != "p:unlisted"
    ]

    def random_list(factory, max_size):
        return pick(
            [
                None,
                [],
                *[
                    [
                        pick([None, *[factory()] * 9])
                        for _ in range(rng.randint(1, max_size))
                    ]
                ]
                * 8,
            ]
        )

    def random_field():
        return {
            "field_path": pick(
                [None, "", "a", "A", "b", "a.b", "a.b.c", "b.a", "a.", ".a"]
            ),
            "field_type": pick(
                [None, "INTEGER", "INTEGER", "NUMERIC", "NUMERIC", "RECORD", "integer"]
            ),
            "field_mode": pick(
                [None, "NULLABLE", "REQUIRED", "REQUIRED", "REPEATED", "required"]
            ),
        }

    def random_options():
        return {
            "write_disposition": pick(
                [None, None, None, "append", "truncate", "APPEND", ""]
            ),
            "detect_schema": pick([None, None, None, "false", "TRUE", "maybe", ""]),
            "target_dataset_location": pick(
                [None, None, None, "", "EU", "eu", "us", " us", "unknown"]
            ),
        }

    tables = [
        listed_table(
            f"{dataset}.t{i}",
            table_type=pick(["TABLE", "TABLE", "TABLE", "VIEW", "view", "EXTERNAL"]),
            num_bytes=pick([None, 0, 5, 2**63 - 1]),
            schema_fields=random_list(random_field, 4),
        )
        for dataset in dataset_specs
        for i in range(150 if dataset == "p:wide" else 12)
    ]
    tables += [listed_table("p:odd.t0", table_spec="p:odd"), listed_table("p:a.t0.t1")]
    specs = [
        f"{dataset}{table}"
        for dataset in (*dataset_specs, "p:new", "p:odd")
        for table in ("", ".t0", ".t1")
    ]
    specs += [None, "", "p:a\n", " p:a", "p.a", "p:a.", "p:a.t0.t1", "p:é", "::a"]
    manifests = [
        {
            "manifest_id": i,
            "job_project": pick([None, "p", "p", "q"]),
            "runner": pick([None, "local", "local", "local"]),
            "copies": random_list(
                lambda: entry(pick(specs), pick(specs), **random_options()), 12
            ),
            **random_options(),
        }
        for i in range(500)
    ]
    return write_listings(
        tmp_path_factory.mktemp("messy"), data_dir, manifests, tables, datasets
    )


@every_report
def test_reports_match_reference_sql(spark, data_dir, report):
    assert_matches_sql(report(spark, data_dir), REPORTS[report], data_dir)


@every_report
@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_reports_match_reference_sql_on_messy_listings(
    spark, messy_dir, report, settings
):
    with session_settings(spark, settings):
        result_df = report(spark, messy_dir)
        assert not result_df.isEmpty()
        assert_matches_sql(result_df, REPORTS[report], messy_dir)


@every_report
def test_reports_on_empty_listings_are_empty(spark, data_dir, tmp_path, report):
    assert report(spark, write_listings(tmp_path, data_dir)).count() == 0


@every_report
def test_reports_use_only_equi_joins_and_prune_unused_columns(spark, data_dir, report):
    plan = explain_plan(report(spark, data_dir))
    read_schemas = " ".join(
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert not any(
        node in plan
        for node in ("Cartesian", "NestedLoop", "Python", "SinglePartition")
    )
    assert not any(
        name in read_schemas
        for name in ("num_workers", "worker_zone", "field_description", "created_at")
    )


def test_validation_needs_no_shuffle(spark, data_dir):
    assert "Exchange" not in explain_plan(
        validation.manifest_entry_validation(spark, data_dir)
    )


def test_validation_verdicts_match_manifest_parser(spark, messy_dir):
    yaml_keys = {
        "source_spec": "source",
        "target_spec": "target",
        "write_disposition": "writeDisposition",
        "detect_schema": "detectSchema",
    }

    def to_yaml_dict(record):
        return {
            key: record[field]
            for field, key in yaml_keys.items()
            if record.get(field) is not None
        }

    verdicts = {
        row[:2]: row.verdict
        for row in validation.manifest_entry_validation(spark, messy_dir).collect()
    }
    for manifest in pq.read_table(f"{messy_dir}/copy_manifests.parquet").to_pylist():
        for entry_no, copy_entry in enumerate(manifest["copies"] or [], start=1):
            copy_entry = to_yaml_dict(copy_entry or {})
            if "p.a" in copy_entry.values():
                continue  # Spark identifiers are accepted by real runs but not by dry runs.
            try:
                parse_manifest(
                    {"project": "p", "copies": [copy_entry], **to_yaml_dict(manifest)}
                )
                allowed_verdicts = ("ok", "unknown_location")
            except Refused as exc:
                allowed_verdicts = (exc.reason,)
            assert verdicts[manifest["manifest_id"], entry_no] in allowed_verdicts


def test_dataset_outcomes_follow_entry_order(spark, data_dir, tmp_path):
    cases = [
        ("x.y:p:new.t", "", ("x.y:p:new", "missing", None)),
        ("x.y:p:new", None, ("x.y:p:new", "create", "eu")),
        ("x.y:p:new.t", "", ("x.y:p:new", "reuse", "eu")),
        ("x.y:p:new.t", "eu", ("x.y:p:new", "reuse", "eu")),
        ("x.y:p:new.t", "US", ("x.y:p:new", "conflict", None)),
        ("p:old.t", "", ("p:old", "existing", "us")),
        ("p:old.t", "US", ("p:old", "already_exists", None)),
    ]
    copies = [
        entry("p:s.t", target, target_dataset_location=location)
        for target, location, _ in cases
    ]
    manifests = [{"manifest_id": 1, "target_dataset_location": "EU", "copies": copies}]
    datasets = [{"dataset_spec": "p:old", "dataset_location": "US"}]
    listings_dir = write_listings(tmp_path, data_dir, manifests, datasets=datasets)
    actual_rows = sorted(
        locations.manifest_location_check(spark, listings_dir).collect()
    )
    assert [row[2:] for row in actual_rows] == [expected for _, _, expected in cases]


def test_preflight_counts_each_incompatible_field_path_once(spark, data_dir, tmp_path):
    source = listed_table(
        "p:s.t", "id INTEGER", "amount NUMERIC", "home RECORD", "home.rooms INTEGER"
    )
    compatible_fields = (
        "ID NUMERIC REQUIRED",
        "amount NUMERIC",
        "home RECORD",
        "home.rooms INTEGER",
    )
    targets = {
        0: (*compatible_fields, "car RECORD", "car.make STRING REQUIRED"),
        2: (*compatible_fields, "home.floor INTEGER REQUIRED", "note STRING REQUIRED"),
        1: (*compatible_fields, "Amount INTEGER", "AMOUNT STRING REPEATED"),
        4: ("id INTEGER REPEATED", "amount INTEGER"),
    }
    tables = [
        source,
        *(
            listed_table(f"p:t.t{error_count}", *fields)
            for error_count, fields in targets.items()
        ),
    ]
    copies = [
        entry("p:s.t", f"p:t.t{error_count}", write_disposition="append")
        for error_count in targets
    ]
    copies += [
        entry("p:s.t", "p:t.t4"),
        entry("p:s.t", "p:t.new"),
        entry("p:s.t", "p:t.new", detect_schema="false"),
    ]
    listings_dir = write_listings(
        tmp_path, data_dir, [{"manifest_id": 1, "copies": copies}], tables
    )
    assert [
        row[3:]
        for row in sorted(preflight.schema_preflight(spark, listings_dir).collect())
    ] == [
        ("compatible", 0),
        ("incompatible", 2),
        ("incompatible", 1),
        ("incompatible", 4),
        ("replace", None),
        ("create", None),
        ("missing_target", None),
    ]


def test_large_dataset_fan_out_is_spread_across_partitions(spark):
    entries_df = spark.range(300).selectExpr(
        "id AS manifest_id", "'p:hot' AS source_spec", "'p:t' AS target_spec"
    )
    tables_df = spark.range(3000).selectExpr(
        "'p:hot' AS dataset_spec",
        "string(id) AS table_name",
        "'p:hot.' || id AS table_spec",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        partition_sizes = [
            row[1]
            for row in resolve_table_copies(entries_df, tables_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 300 * 3000
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_skewed_source_uses_skew_join(spark):
    source_expr = "if(id % 2 = 0, 'p:d0', 'p:d' || id) AS source_spec"
    entries_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id AS manifest_id", source_expr, "'p:t' AS target_spec"
    )
    tables_df = spark.range(1).selectExpr(
        "'p:d' || id AS dataset_spec", "'t' AS table_name", "'p:d0.t' AS table_spec"
    )
    with session_settings(spark, SMALL_TASKS):
        result_df = resolve_table_copies(entries_df, tables_df)
        assert len(result_df.collect()) == 20_000
        assert "skew=true" in explain_plan(result_df)


def test_skewed_target_dataset_uses_skew_join(spark, data_dir):
    manifest_schema = spark.read.parquet(f"{data_dir}/copy_manifests.parquet").schema
    target_expr = "if(id % 2 = 0, 'p:hot', 'p:d' || id)"
    manifests_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id AS manifest_id",
        f"array(named_struct('target_spec', {target_expr})) AS copies",
    )
    datasets_df = spark.range(100).selectExpr(
        "'p:d' || id AS dataset_spec", "'EU' AS dataset_location"
    )
    with session_settings(spark, NO_BROADCAST | SMALL_TASKS):
        result_df = locations.check_locations(
            manifests_df.to(manifest_schema), datasets_df
        )
        assert len(result_df.collect()) == 40_000
        assert "skew=true" in explain_plan(result_df)


@pytest.mark.parametrize(
    "report, join_key",
    [
        (preflight.schema_preflight, "source_table"),
        (volume.staging_area_volume, "dataset_spec"),
    ],
    ids=["preflight", "staging areas"],
)
def test_table_with_many_replicas_uses_skew_join(
    spark, data_dir, tmp_path, report, join_key
):
    targets = [f"p:d{i}.t" for i in range(20_000)]
    manifests = [
        {
            "manifest_id": i,
            "job_project": "p",
            "copies": [entry("p:hot.t", target, target_dataset_location="eu")],
        }
        for i, target in enumerate(targets)
    ]
    tables = [listed_table(spec, "id INTEGER") for spec in ("p:hot.t", *targets)]
    datasets = [{"dataset_spec": "p:hot", "dataset_location": "US"}]
    listings_dir = write_listings(tmp_path, data_dir, manifests, tables, datasets)
    with session_settings(
        spark, NO_BROADCAST | SMALL_TASKS | {"spark.sql.files.maxPartitionBytes": "32k"}
    ):
        result_df = report(spark, listings_dir)
        result_df.collect()
        assert re.search(
            rf"skew=true\) \[{join_key}#\d+\]", explain_plan(result_df, "simple")
        )


def test_reads_yaml_manifests_into_report_compatible_listing(spark, tmp_path):
    (tmp_path / "team").mkdir()
    (tmp_path / "notes.txt").write_text("not a manifest")
    (tmp_path / "broken.yml").write_text("copies: [")
    (tmp_path / "team/nightly.yaml").write_text("""
        project: acme
        runner: local
        targetDatasetLocation: moon
        copies:
          - {source: "p:a", target: "p:b", detectSchema: false, targetDatasetLocation: null, numWorkers: 2}
          - {source: "p:a", target: "p:c"}
          -
        """)
    manifests_df = read_manifests(spark, str(tmp_path))
    verdicts_df = validation.validate_entries(manifests_df).join(
        manifests_df, "manifest_id"
    )
    assert sorted(
        verdicts_df.select(
            substring_index("manifest_path", "/", -1), "entry_no", "verdict"
        ).collect()
    ) == [
        ("broken.yml", 0, "no_copies"),
        ("nightly.yaml", 1, "ok"),
        ("nightly.yaml", 2, "unknown_location"),
        ("nightly.yaml", 3, "missing_name"),
    ]


def test_write_conflicts_match_hand_computed_values(spark, data_dir, tmp_path):
    append = {"write_disposition": "append"}
    tables = [
        listed_table("p:a.t"),
        listed_table("p:a.u"),
        listed_table("p:a.v", table_type="VIEW"),
    ]
    copies = [
        [
            entry("p:a", "p:b", **append),
            entry("p:a.t", "p:c.alone"),
            entry("p:a.u", "p:c.alone"),
        ],
        [
            entry("p:a.u", "p:b.t"),
            entry("p:a.t", "p:b.t", **append),
            entry("p:a.t", "p:b.v"),
        ],
        [entry("p:a.t", "p:b.t"), entry("p:a.t", "p:b.u", **append)],
    ]
    manifests = [
        {"manifest_id": i, "copies": entries}
        for i, entries in enumerate(copies, start=1)
    ]
    listings_dir = write_listings(tmp_path, data_dir, manifests, tables)
    assert copy_plan.manifest_write_conflicts(spark, listings_dir).collect() == [
        ("p:b.t", 3, 2, 4, 2)
    ]


def test_staging_volumes_match_hand_computed_values(spark, data_dir, tmp_path):
    tables = [listed_table("p:a.t", num_bytes=100), listed_table("p:a.u", num_bytes=10)]
    dataset_locations = {"p:a": "US", "p:near": "US", "p:far": "EU"}
    datasets = [
        {"dataset_spec": spec, "dataset_location": location}
        for spec, location in dataset_locations.items()
    ]
    copies = [
        [entry("p:a", "p:far"), entry("p:a.t", "p:far.again"), entry("p:a", "p:near")],
        [entry("p:a.u", "p:far.u"), entry("p:a.t", "p:unlisted.t")],
    ]
    manifests = [
        {"manifest_id": i, "job_project": "p", "copies": entries}
        for i, entries in enumerate(copies)
    ]
    listings_dir = write_listings(tmp_path, data_dir, manifests, tables, datasets)
    assert sorted(volume.staging_area_volume(spark, listings_dir).collect()) == [
        ("p", "export", "us", 2, 3, 120, 110),
        ("p", "import", "eu", 2, 4, 220, 210),
    ]
