import logging

import pytest
import yaml

from tableferry import CopyOptions, Refused
from tableferry.plans.manifest import parse_manifest
from tests.helpers import make_manifest

GOOD = ("acme:a.t", "acme:b.t")


def test_option_precedence_is_entry_then_global_then_default():
    manifest = parse_manifest(yaml.safe_load("""
            project: acme
            writeDisposition: append
            targetDatasetLocation: EU
            copies:
              - {source: "acme:a.t", target: "acme:b.t"}
              - {source: "acme:a", target: "acme:c", writeDisposition: truncate, detectSchema: "FALSE"}
              - {source: "acme:a", target: "acme:d", targetDatasetLocation: null, composite: false}
              - {source: "acme:a", target: "acme:e", targetDatasetLocation: "", liveSource: true}
            """))
    assert [entry.options for entry in manifest.entries] == [
        CopyOptions("append", True, "eu"),
        CopyOptions("truncate", False, "eu"),
        CopyOptions("append", True, None, composite=False),
        CopyOptions("append", True, None, live_source=True),
    ]


def test_defaults_to_truncate_with_schema_detection():
    assert parse_manifest(make_manifest(GOOD)).entries[0].options == CopyOptions(
        "truncate", True, None
    )


def test_cluster_options_are_accepted_with_a_warning(caplog):
    document = make_manifest(
        (*GOOD, {"numWorkers": 2, "zone": "z"}),
        runner="local",
        maxNumWorkers=9,
        workerMachineType="m",
    )
    with caplog.at_level(logging.WARNING):
        assert parse_manifest(document) == parse_manifest(make_manifest(GOOD))
    assert "maxNumWorkers, numWorkers, runner, workerMachineType, zone" in caplog.text


@pytest.mark.parametrize(
    "entry, reason",
    [
        (None, "missing_name"),
        ({"source": "acme:a.t"}, "missing_name"),
        ({"target": "acme:a.t"}, "missing_name"),
        ({"source": "acme:a.t", "target": "<project>:b.t"}, "bad_name"),
        ({"source": 7, "target": "acme:b.t"}, "bad_name"),
        ({"source": "acme:a", "target": "acme:b.t"}, "mixed_forms"),
        ({"source": "acme:a.t", "target": "acme:b"}, "mixed_forms"),
        ({"source": "acme:a", "target": "acme:a"}, "self_copy"),
        (
            {"source": "acme:a", "target": "acme:b", "writeDisposition": "APPEND"},
            "bad_disposition",
        ),
        (
            {"source": "acme:a", "target": "acme:b", "writeDisposition": None},
            "bad_disposition",
        ),
        (
            {"source": "acme:a", "target": "acme:b", "detectSchema": "maybe"},
            "bad_detect_schema",
        ),
        (
            {"source": "acme:a", "target": "acme:b", "writeDispostion": "append"},
            "unknown_key",
        ),
        ("acme:a to acme:b", "bad_manifest"),
    ],
)
def test_invalid_entry_reports_entry_number_and_reason(entry, reason):
    document = make_manifest(GOOD)
    document["copies"].append(entry)
    with pytest.raises(Refused, match=f"^entry 2: .*{reason}") as exc_info:
        parse_manifest(document)
    assert (exc_info.value.entry_no, exc_info.value.reason) == (2, reason)


@pytest.mark.parametrize(
    "document, reason",
    [
        (None, "no_copies"),
        ({"project": "acme"}, "no_copies"),
        ({"project": "acme", "copies": []}, "no_copies"),
        ({"project": "acme", "copies": "all"}, "bad_manifest"),
        (["acme"], "bad_manifest"),
        (make_manifest(GOOD, project=None), "missing_project"),
        (make_manifest(GOOD, source="acme:a.t"), "unknown_key"),
    ],
)
def test_rejects_invalid_manifest(document, reason):
    with pytest.raises(Refused) as exc_info:
        parse_manifest(document)
    assert exc_info.value.reason == reason
