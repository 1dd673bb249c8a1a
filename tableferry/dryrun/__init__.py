"""Dry-run reports across all of an organisation's manifests.

The reports use three input DataFrames, each of which may be far too large for one machine:

- manifests: ``manifest_id``, ``job_project``, ``runner``, the global options ``write_disposition``,
  ``detect_schema`` and ``target_dataset_location``, and ``copies``, an array of structs with
  ``source_spec``, ``target_spec`` and the same options. Values are unvalidated strings, null where absent.
  ``manifest_files.read_manifests`` builds this DataFrame from YAML files.
- datasets: ``dataset_spec`` and ``dataset_location``.
- tables: ``table_spec``, ``dataset_spec``, ``table_name``, ``table_type``, ``num_bytes`` and
  ``schema_fields``, an array of structs with ``field_path``, ``field_type`` and ``field_mode``.

Names are matched exactly as written.
"""
