"""Run the README examples with local directories in place of S3 buckets."""

import io
import re
from pathlib import Path

import pytest

from tableferry import Warehouse, cli
from tableferry.jobs.sandbox import clear_catalog

README = Path(__file__).parents[1] / "README.md"


@pytest.fixture
def examples(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    spark.sql("SELECT 1L AS id, DATE '2024-01-01' AS day").write.parquet(
        f"{tmp_path}/acme-us/landing/orders"
    )
    text = README.read_text(encoding="utf-8").replace("s3a://", f"{tmp_path}/")
    return lambda language: re.findall(rf"```{language}\n(.*?)```", text, re.DOTALL)


def test_each_cli_example_succeeds_with_empty_catalog(spark, examples):
    for name, content in zip(
        ("warehouse.yaml", "manifest.yaml"), examples("yaml"), strict=True
    ):
        Path(name).write_text(content)
    Path("warehouse.yaml").write_text(
        Path("warehouse.yaml").read_text() + "namespacePrefix: readme_"
    )
    for command in examples("sh")[0].splitlines():
        clear_catalog(Warehouse(spark, namespace_prefix="readme_"))
        out = io.StringIO()
        arguments = command.removeprefix("python -m tableferry ").split()
        assert cli.main(arguments, spark=spark, out=out) == cli.EXIT_OK, out.getvalue()


def test_python_example_populates_expected_tables(spark, examples):
    exec_globals = {"spark": spark}
    exec(examples("python")[0], exec_globals)
    warehouse = exec_globals["warehouse"]
    dataset = "shop:sales_eu"
    counts = {
        table: warehouse.scan(f"{dataset}.{table}").count()
        for table in warehouse.list_tables(dataset)
    }
    assert counts == {"by_day": 1, "history": 1, "live": 1, "orders": 1}
