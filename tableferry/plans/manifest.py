"""Parse manifests (ordered lists of copies with global options) and run the validation that needs no catalog."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import yaml

from tableferry.errors import Refused
from tableferry.functions.strict_yaml import load_yaml
from tableferry.sources import names
from tableferry.sources.files import Files

log = logging.getLogger(__name__)

TRUNCATE = "truncate"
APPEND = "append"

# Manifest keys that may be set globally or per entry, mapped to their CopyOptions fields.
_OPTION_KEYS = {
    "writeDisposition": "write_disposition",
    "detectSchema": "detect_schema",
    "targetDatasetLocation": "target_location",
    "composite": "composite",
    "liveSource": "live_source",
}
# Cluster sizing and placement keys. Accepted but ignored, because spark-submit controls these settings.
_CLUSTER_KEYS = {"runner", "numWorkers", "maxNumWorkers", "workerMachineType", "zone"}


@dataclass(frozen=True)
class CopyOptions:
    """Options controlling how a copy reads its source and writes its target.

    ``write_disposition``: ``truncate`` replaces the target's rows and ``append`` adds to them.
    ``detect_schema``: create or replace the target's schema from the source's. If false, the target
    must exist and its schema is enforced.
    ``target_location``: create the target dataset in this location. If None, the dataset must exist.
    ``composite``: stage the copy concurrently with other copies. If false, it waits for all earlier ones.
    ``live_source``: the source receives concurrent appends, so read a snapshot of complete appends only.
    """

    write_disposition: str = TRUNCATE
    detect_schema: bool = True
    target_location: str | None = None
    composite: bool = True
    live_source: bool = False

    def __post_init__(self):
        if self.write_disposition not in (TRUNCATE, APPEND):
            detail = f"the write disposition must be {TRUNCATE} or {APPEND}, not {self.write_disposition!r}"
            raise Refused("bad_disposition", detail)
        for flag in ("detect_schema", "composite", "live_source"):
            flag_value = str(getattr(self, flag)).lower()
            if flag_value not in ("true", "false"):
                raise Refused(
                    f"bad_{flag}",
                    f"{flag} must be true or false, not {getattr(self, flag)!r}",
                )
            object.__setattr__(self, flag, flag_value == "true")
        location = "" if self.target_location is None else str(self.target_location)
        object.__setattr__(self, "target_location", location.lower() or None)

    @property
    def truncates(self) -> bool:
        return self.write_disposition == TRUNCATE


@dataclass(frozen=True)
class Entry:
    """A manifest entry that copies either a single table or every table in a dataset."""

    source: str
    target: str
    options: CopyOptions = CopyOptions()

    def __post_init__(self):
        _check_names(self.source, self.target)


@dataclass(frozen=True)
class Manifest:
    """``project`` owns the staging areas that the run uses, and the datasets that are named without a project."""

    project: str
    entries: tuple[Entry, ...]

    def __post_init__(self):
        if not self.entries:
            raise Refused("no_copies", "the manifest lists no copies")
        if not self.project or not isinstance(self.project, str):
            raise Refused("missing_project", "the manifest names no project")


def parse_manifest(document: object) -> Manifest:
    """Build a validated manifest from parsed YAML. Entry options override global options, which override defaults.

    An entry key with a null value still overrides, which lets an entry unset a global location. Unknown keys
    are rejected, because a misspelt ``writeDisposition`` would otherwise truncate the target.
    """
    settings = _validate_mapping(document, {"project", "copies"})
    copies = settings.get("copies") or []
    if not isinstance(copies, list):
        raise Refused("bad_manifest", "copies must be a list")

    entries = []
    ignored_keys = _CLUSTER_KEYS.intersection(settings)
    for entry_no, raw_entry in enumerate(copies, start=1):
        with blaming_entry(entry_no):
            merged = settings | _validate_mapping(raw_entry, {"source", "target"})
            _check_names(merged.get("source"), merged.get("target"))
            options = {
                option: merged[key]
                for key, option in _OPTION_KEYS.items()
                if key in merged
            }
            entries.append(
                Entry(merged["source"], merged["target"], CopyOptions(**options))
            )
            ignored_keys |= _CLUSTER_KEYS.intersection(merged)
    if ignored_keys:
        log.warning(
            "ignoring %s: the cluster is set up through spark-submit",
            ", ".join(sorted(ignored_keys)),
        )
    return Manifest(settings.get("project"), tuple(entries))


def read_yaml(files: Files, path: str) -> object:
    if not files.is_file(path):
        raise Refused("missing_file", f"there is no file {path}")
    try:
        return load_yaml(files.read_text(path))
    except yaml.YAMLError as error:
        raise Refused("bad_yaml", f"{path} is not valid YAML: {error}") from error


def as_manifest(files: Files, manifest: Manifest | Mapping | str) -> Manifest:
    """Return a ``Manifest`` from an existing instance, parsed YAML, or a YAML file path."""
    if isinstance(manifest, Manifest):
        return manifest
    return parse_manifest(
        manifest if isinstance(manifest, Mapping) else read_yaml(files, str(manifest))
    )


@contextmanager
def blaming_entry(entry_no: int) -> Iterator[None]:
    try:
        yield
    except Refused as error:
        error.entry_no = entry_no
        raise


def _validate_mapping(config: object, extra_allowed_keys: set[str]) -> dict:
    config = {} if config is None else config
    if not isinstance(config, Mapping):
        raise Refused("bad_manifest", f"expected keys and values, found {config!r}")
    unknown_keys = set(config) - extra_allowed_keys - set(_OPTION_KEYS) - _CLUSTER_KEYS
    if unknown_keys:
        raise Refused(
            "unknown_key", f"unknown key {', '.join(sorted(map(str, unknown_keys)))}"
        )
    return dict(config)


def _check_names(source: object, target: object) -> None:
    for role, spec in (("source", source), ("target", target)):
        if spec is None:
            raise Refused("missing_name", f"there is no {role}")
    for spec in (source, target):
        if not isinstance(spec, str) or not names.is_valid(spec):
            raise Refused(
                "bad_name",
                f"{spec!r} is neither project:dataset nor project:dataset.table",
            )
    if names.is_table(source) != names.is_table(target):
        raise Refused(
            "mixed_forms",
            f"{source} and {target} must both be tables or both be datasets",
        )
    if source == target:
        raise Refused("self_copy", f"{source} would be copied onto itself")
