import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableferry.sources import names


@pytest.mark.parametrize(
    "spec, is_table, project, dataset",
    [
        ("acme:sales", False, "acme", "acme:sales"),
        ("acme:sales.orders", True, "acme", "acme:sales"),
        (
            "acme.example:open-data:sales",
            False,
            "acme.example:open-data",
            "acme.example:open-data:sales",
        ),
        (
            "acme.example:open-data:sales.orders",
            True,
            "acme.example:open-data",
            "acme.example:open-data:sales",
        ),
        ("sales", False, "default", "sales"),
        ("sales.orders", True, "default", "sales"),
        ("lake.sales.orders", True, "default", "lake.sales"),
    ],
)
def test_parses_name_components(spec, is_table, project, dataset):
    assert names.is_valid(spec)
    assert (names.is_table(spec), names.project_of(spec), names.dataset_of(spec)) == (
        is_table,
        project,
        dataset,
    )


@pytest.mark.parametrize(
    "spec",
    [
        "",
        ":sales",
        "acme:",
        "acme:sales.",
        "acme:a.b.c",
        "acme:sa-les",
        " acme:sales",
        "acme:s\n",
        "acme:é",
    ],
)
def test_rejects_malformed_names(spec):
    assert not names.is_valid(spec)


def test_only_table_part_of_warehouse_name_is_case_insensitive():
    assert names.canonical_name("acme:Sales.Orders") == "acme:Sales.orders"
    assert names.canonical_name("Sales.Orders") == "sales.orders"


@given(st.sets(st.from_regex(r"[aA_.:-]{1,3}:[aA_]{1,4}", fullmatch=True), max_size=40))
def test_datasets_map_to_unique_valid_namespaces(datasets):
    namespaces = {names.namespace_for(dataset) for dataset in datasets}
    assert len(namespaces) == len(datasets)
    assert all(re.fullmatch("[a-z0-9_]+", namespace) for namespace in namespaces)
