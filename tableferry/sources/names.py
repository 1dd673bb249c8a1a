"""Parse and normalize location, dataset and table names.

A warehouse name is ``project:dataset`` or ``project:dataset.table``; the project may itself contain dots,
colons and hyphens. A name without a colon is a Spark name and is used as is: ``namespace``,
``namespace.table`` or ``catalog.namespace.table``. In a manifest only, it may also be shorthand for a name in the
manifest's project.
"""

from __future__ import annotations

import hashlib
import re

# Default warehouse locations, used unless others are configured.
STANDARD_LOCATIONS = (
    "us",
    "eu",
    "asia-northeast1",
    "australia-southeast1",
    "europe-west2",
)

SPARK_PROJECT = "default"

WAREHOUSE_NAME = r"[A-Za-z0-9_.:-]+:[A-Za-z0-9_]+(\.[A-Za-z0-9_]+)?"
_SPARK_NAME = r"[A-Za-z0-9_]+(\.[A-Za-z0-9_]+){0,2}"
_LOSSLESS_DATASET_PATTERN = r"[a-z0-9]+:[a-z0-9]+(_[a-z0-9]+)*"


def is_valid(spec: str) -> bool:
    return re.fullmatch(f"{WAREHOUSE_NAME}|{_SPARK_NAME}", spec) is not None


def is_table(spec: str) -> bool:
    return "." in spec.rpartition(":")[2]


def project_of(spec: str) -> str:
    """Return the project of a warehouse name, or ``default`` for a Spark name."""
    return spec.rpartition(":")[0] or SPARK_PROJECT


def dataset_of(spec: str) -> str:
    return spec.rpartition(".")[0] if is_table(spec) else spec


def bare_name(table: str) -> str:
    return table.rpartition(".")[2]


def canonical_name(table: str) -> str:
    """Return the canonical table name. Only the ``project:dataset`` part of a warehouse name is case-sensitive."""
    return (
        f"{dataset_of(table)}.{bare_name(table).lower()}"
        if ":" in table
        else table.lower()
    )


def slugify(text: str) -> str:
    """Convert text to lowercase letters, digits and underscores, which every catalog and file system accepts."""
    return re.sub("[^a-z0-9]+", "_", text.lower())


def namespace_for(dataset: str) -> str:
    """Return the Spark namespace for ``project:dataset``.

    Namespaces are case-insensitive and allow no punctuation. If the conversion is lossy, a hash of the
    original name is appended so that ``a-b:sales``, ``a.b:sales`` and ``a-b:Sales`` do not collide.
    """
    project, _, name = dataset.rpartition(":")
    if re.fullmatch(_LOSSLESS_DATASET_PATTERN, dataset):
        return f"{project}__{name}"
    return f"{slugify(project)}__{slugify(name)}__{hashlib.sha256(dataset.encode()).hexdigest()[:12]}"
