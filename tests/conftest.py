import pytest
from pyspark.sql import SparkSession

from tableferry.sources import files as file_access
from tableferry.sources.files import Files, parent_of
from tests.helpers import make_warehouse, data_dir_for_scale


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    (base_dir / "elsewhere").mkdir()
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # Mount viewfs://elsewhere/data as a secondary file system; renames into it from the primary one fail.
        .config(
            "spark.hadoop.fs.viewfs.mounttable.elsewhere.link./data",
            (base_dir / "elsewhere").as_uri(),
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return data_dir_for_scale("sf0.01")


@pytest.fixture(autouse=True)
def cluster_rename_rules(monkeypatch):
    """Enforce HDFS rename semantics: unlike a local rename, never overwrite or create missing parent directories."""
    original_rename = Files.rename

    def strict_rename(files, source, destination):
        assert files.exists(parent_of(destination)) and not files.exists(
            destination
        ), destination
        original_rename(files, source, destination)

    monkeypatch.setattr(Files, "rename", strict_rename)


@pytest.fixture
def costly_renames(monkeypatch):
    """Treat the local file system as an object store."""
    monkeypatch.setattr(file_access, "OBJECT_STORES", {"file"})


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create a warehouse with the empty datasets ``acme:src`` and ``acme:near`` in us, and ``acme:far`` in eu."""
    return make_warehouse(spark, tmp_path)
