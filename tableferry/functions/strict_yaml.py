"""Strict YAML parsing, so that duplicate keys and implicit booleans cannot silently change a manifest."""

from __future__ import annotations

import re
import sys

import yaml
from pyspark import cloudpickle

# Pickle this module by value so that executors parsing manifests need only PyYAML installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def load_yaml(text: str) -> object:
    """Parse like ``yaml.safe_load``, but reject duplicate keys and keep ``yes``, ``off``, etc. as strings."""

    class StrictLoader(yaml.SafeLoader):
        def resolve(self, kind, value, implicit):
            tag = super().resolve(kind, value, implicit)
            is_ambiguous_bool = tag.endswith(":bool") and not re.fullmatch(
                "true|false", value, re.IGNORECASE
            )
            return self.DEFAULT_SCALAR_TAG if is_ambiguous_bool else tag

        def compose_mapping_node(self, anchor):
            mapping = super().compose_mapping_node(anchor)
            seen = set()
            for key in (
                key for key, _ in mapping.value if isinstance(key, yaml.ScalarNode)
            ):
                if key.value in seen:
                    raise yaml.MarkedYAMLError(
                        problem=f"key {key.value} is repeated",
                        problem_mark=key.start_mark,
                    )
                seen.add(key.value)
            return mapping

    return yaml.load(text, StrictLoader)
