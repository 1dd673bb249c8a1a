import io
import os
import subprocess
import sys
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import yaml

import tableferry
from tableferry import Layout, cli
from tableferry.sources.settings import open_warehouse

MANIFEST = """
project: acme
runner: local
copies:
  - source: open-data:sales
    target: acme:sales_eu
    targetDatasetLocation: EU
    numWorkers: 2
  - source: open-data:sales.orders
    target: acme:sales_eu.orders
    writeDisposition: append
"""


@pytest.fixture
def home(tmp_path):
    (tmp_path / "orders").mkdir()
    pq.write_table(pa.table({"n": [1, 2, None]}), tmp_path / "orders/first.parquet")
    (tmp_path / "manifest.yaml").write_text(MANIFEST)
    (tmp_path / "warehouse.yaml").write_text(f"""
        locations: {{us: {tmp_path}/us, eu: {tmp_path}/eu}}
        stateDir: {tmp_path}/runs
        namespacePrefix: cli{uuid.uuid4().hex}_
        datasets:
          acme:nightly: {{location: eu}}
          open-data:sales:
            location: US
            tables: {{orders: {tmp_path}/orders}}
        """)
    return tmp_path


@pytest.fixture
def command(spark, home, monkeypatch):
    monkeypatch.chdir(home)

    def run_cli(command_line):
        out = io.StringIO()
        status = cli.main(
            [*command_line.split(), "--warehouse", "warehouse.yaml"],
            spark=spark,
            out=out,
        )
        return status, [" ".join(line.split()) for line in out.getvalue().splitlines()]

    return run_cli


def test_plan_lists_copies_without_executing_them(command, home):
    status, lines = command("plan manifest.yaml")
    assert (status, lines[0]) == (0, "would create dataset acme:sales_eu in eu")
    assert (
        lines[3]
        == "1 open-data:sales.orders acme:sales_eu.orders truncate True us eu True not_run -"
    )
    (dataset_dir,) = (home / "eu").iterdir()
    assert dataset_dir.name.endswith("nightly") and [
        path.name for path in dataset_dir.rglob("[!.]*.*")
    ] == ["dataset.json"]
    assert not (home / "runs").exists()


def test_run_then_resume_then_audit(command):
    status, lines = command("run manifest.yaml --run-id first")
    assert (status, lines[0]) == (0, "run first")
    assert lines[2:] == [
        "1 open-data:sales.orders acme:sales_eu.orders truncate True us eu True copied 3",
        "2 open-data:sales.orders acme:sales_eu.orders append True us eu True copied 3",
    ]
    assert command("resume first") == (status, lines)
    status, lines = command("audit open-data:sales acme:sales_eu")
    assert (status, lines[1:]) == (1, ["orders 3 6 0 3 rows_differ"])


def test_rejects_second_run_when_target_dataset_exists(command):
    command("run manifest.yaml")
    status, (line,) = command("run manifest.yaml")
    assert (
        status,
        line.startswith("refused: entry 1:"),
        line.endswith("(dataset_exists)"),
    ) == (2, True, True)


@pytest.mark.parametrize(
    "content, reason",
    [
        ("copies: [", "bad_yaml"),
        (None, "missing_file"),
        (MANIFEST + "    writeDisposition: truncate", "bad_yaml"),
        (MANIFEST + "    detectSchema: yes", "bad_detect_schema"),
    ],
    ids=["cut off", "absent", "repeated key", "loose boolean"],
)
def test_rejects_invalid_or_missing_manifest(command, home, content, reason):
    if content:
        (home / "other.yaml").write_text(content)
    status, lines = command("run other.yaml")
    assert (status, lines[-1].endswith(f"({reason})")) == (2, True)


@pytest.mark.parametrize(
    "settings", ["[]", "{location: {}}", "{datasets: {'acme:sales': {tables: {}}}}"]
)
def test_rejects_invalid_warehouse_settings(command, home, settings):
    (home / "warehouse.yaml").write_text(settings)
    status, (line,) = command("plan manifest.yaml")
    assert (status, line.endswith("(bad_settings)")) == (2, True)


def test_repair_reports_copied_row_count(spark, command, home):
    warehouse = open_warehouse(
        spark, yaml.safe_load((home / "warehouse.yaml").read_text())
    )
    warehouse.declare_table(
        "acme:nightly.orders", "note string, n bigint", Layout(partition_by=("n",))
    )
    reports = [
        command("repair open-data:sales.orders acme:nightly.orders") for _ in range(2)
    ]
    assert [(status, lines[-1].split()[-1]) for status, lines in reports] == [
        (0, "3"),
        (0, "0"),
    ]


def test_failed_run_reports_status_of_every_copy(command, home):
    command("plan manifest.yaml")
    # Deliberately corrupt the test's Parquet file with dummy content.
    (home / "orders/first.parquet").write_text("not Parquet")
    status, lines = command("run manifest.yaml")
    assert (status, [line.split()[-2] for line in lines[2:4]]) == (
        1,
        ["failed", "not_run"],
    )


def test_replicate_processes_available_files_and_exits(command, home):
    command_line = "replicate open-data:sales.orders acme:nightly.orders --stream-id orders --max-bytes-per-batch 1"
    assert command(command_line) == (0, ["appended 3 rows to acme:nightly.orders"])
    pq.write_table(pa.table({"n": [4]}), home / "orders/second.parquet")
    pq.write_table(pa.table({"n": [5]}), home / "orders/third.parquet")
    assert command(command_line) == (0, ["appended 1 rows to acme:nightly.orders"] * 2)


def test_tables_persist_across_processes_without_a_metastore(command, home):
    (home / "nightly.yaml").write_text(
        '{project: acme, writeDisposition: append, copies: [{source: "open-data:sales", target: sales_eu}]}'
    )
    env = os.environ | {
        "PYTHONPATH": str(Path(tableferry.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell",
    }
    for manifest in ("manifest.yaml", "nightly.yaml"):
        args = [
            sys.executable,
            "-m",
            "tableferry",
            "run",
            manifest,
            "--warehouse",
            "warehouse.yaml",
        ]
        subprocess.run(args, cwd=home, env=env, check=True, timeout=300)
    assert command("audit open-data:sales acme:sales_eu")[1][1:] == [
        "orders 3 9 0 6 rows_differ"
    ]
