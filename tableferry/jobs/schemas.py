"""Jobs that exercise target schemas, either detected from the source or declared in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tableferry.audit.contents import build_column_report
from tableferry.functions.frames import count_rows_with_labels, union_by_name
from tableferry.functions.schemas import map_fields, mark_required
from tableferry.functions.threads import map_parallel
from tableferry.jobs.sandbox import Sandbox, capture_refusal, get_copy_status
from tableferry.operators.copying import copy_dataset, copy_table
from tableferry.sources.folders import read_table, table_path

_REVIEW_TABLE_DDL = """
    OBS_ID bigint, TERRITORY_CODE string, SERIES_ID bigint, REF_YEAR bigint, OBS_VALUE double,
    AMOUNT decimal(38,9), OBS_STATUS string, REVIEW_NOTE string, RELEASE_DATE date, LOADED_AT timestamp_ntz
"""
_REVISED_SURVEY_DDL = """
    return_id bigint, submitted_at timestamp_ntz, territory_code string,
    household struct<geo: struct<lon: double, lat: double, altitude: double>, rooms: bigint, dwelling: string>,
    members array<struct<schooling: string, occupation: string, age: bigint,
                         incomes: array<struct<yearly_pay: decimal(38,9), income_kind: string>>>>,
    replies array<struct<reply_text: string, question_code: string>>, topic_tags array<string>
"""


def detected_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create targets using schema detection and list their columns. NOT NULL constraints and comments are not copied."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.create_dataset("office:documented", "us")
    tables = ("indicator_archive", "station_readings", "survey_returns")

    def declare_annotated_source(table: str) -> None:
        schema = StructType()
        for field in read_table(spark, data_dir, table).schema:
            schema.add(
                field.name,
                field.dataType,
                metadata={"comment": f"{field.name} as delivered"},
            )
        schema = mark_required(schema, ["obs_id", "return_id"])
        sandbox.declare_table(
            f"office:documented.{table}", schema, folder=table_path(data_dir, table)
        )

    map_parallel(spark, declare_annotated_source, tables)
    copy_dataset(
        sandbox,
        "office:documented",
        "office:detected",
        write_disposition="append",
        target_location="us",
    )
    return union_by_name(
        map_parallel(
            spark,
            lambda table: build_column_report(sandbox, f"office:detected.{table}"),
            tables,
        )
    )


_DETECTED_COLUMNS_OF_TABLE_SQL = """
SELECT '{table}' AS table_name, column_index::INT AS column_no, column_name,
       CASE WHEN data_type LIKE '%[]' THEN 'array' WHEN data_type LIKE 'STRUCT%' THEN 'struct'
            WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BLOB' THEN 'binary'
            WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz' WHEN data_type LIKE 'TIMESTAMP %' THEN 'timestamp'
            ELSE lower(data_type) END AS data_type,
       false AS is_required, NULL::VARCHAR AS column_description, null_count
FROM duckdb_columns()
JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\\0" FROM {table})
      ON COLUMNS(*) INTO NAME column_name VALUE null_count) USING (column_name)
WHERE table_name = '{table}'
"""
DETECTED_COLUMNS_SQL = "UNION ALL".join(
    _DETECTED_COLUMNS_OF_TABLE_SQL.format(table=table)
    for table in ("indicator_archive", "station_readings", "survey_returns")
)


def nested_copy_detected_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the nested survey returns to a new dataset in London, detecting the schema from the source."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.mount("office:fieldwork", "us", "survey_returns")
    target = "office:london.survey_returns"
    copy_table(
        sandbox,
        "office:fieldwork.survey_returns",
        target,
        target_location="europe-west2",
    )
    return sandbox.scan(target).withColumn(
        "dataset_location", lit(sandbox.location_of(target))
    )


SURVEYS_IN_LONDON_SQL = (
    "SELECT *, 'europe-west2' AS dataset_location FROM survey_returns"
)


def nested_copy_into_declared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the nested survey returns to a table in another location that is declared with the same schema."""
    sandbox = Sandbox(spark, data_dir)
    source = "office:fieldwork.survey_returns"
    target = "office:europe.survey_returns"
    sandbox.mount("office:fieldwork", "us", "survey_returns")
    sandbox.create_dataset("office:europe", "eu")
    sandbox.declare_table(target, sandbox.scan(source).schema)
    copy_table(sandbox, source, target, detect_schema=False)
    return sandbox.scan(target)


SURVEY_RETURNS_SQL = "SELECT * FROM survey_returns"


def declared_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into a table with different column order and casing, wider types and an extra column."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.mount("office:history", "us", "indicator_archive")
    sandbox.declare_table("office:history.for_review", _REVIEW_TABLE_DDL)
    copy_table(
        sandbox,
        "office:history.indicator_archive",
        "office:history.for_review",
        detect_schema=False,
    )
    target_df = sandbox.scan("office:history.for_review")
    return target_df.toDF(*(name.lower() for name in target_df.columns))


WIDENED_ARCHIVE_SQL = """
SELECT obs_id, territory_code, series_id, ref_year::BIGINT AS ref_year, obs_value::DOUBLE AS obs_value,
       amount::DECIMAL(38, 9) AS amount, obs_status, NULL::VARCHAR AS review_note, release_date, loaded_at
FROM indicator_archive
"""


def nested_load_evolved_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the survey returns to a table with reordered, widened and additional nested fields."""
    sandbox = Sandbox(spark, data_dir)
    source = "office:fieldwork.survey_returns"
    target = "office:fieldwork.revised_returns"
    sandbox.mount("office:fieldwork", "us", "survey_returns")
    sandbox.declare_table(target, _REVISED_SURVEY_DDL)
    copy_table(sandbox, source, target, write_disposition="append", detect_schema=False)
    return sandbox.scan(target)


REVISED_SURVEYS_SQL = """
SELECT return_id, submitted_at, territory_code,
       CASE WHEN household IS NOT NULL THEN {
           geo: CASE WHEN household.geo IS NOT NULL
                     THEN {lon: household.geo.lon, lat: household.geo.lat, altitude: NULL::DOUBLE} END,
           rooms: household.rooms::BIGINT, dwelling: household.dwelling} END AS household,
       [CASE WHEN m IS NOT NULL THEN {
            schooling: NULL::VARCHAR, occupation: m.occupation, age: m.age::BIGINT,
            incomes: [CASE WHEN i IS NOT NULL
                           THEN {yearly_pay: i.yearly_pay::DECIMAL(38, 9), income_kind: i.income_kind} END
                      FOR i IN m.incomes]} END
        FOR m IN members] AS members,
       [CASE WHEN r IS NOT NULL THEN {reply_text: r.reply_text, question_code: r.question_code} END
        FOR r IN replies] AS replies,
       topic_tags
FROM survey_returns
"""


def incompatible_target_refusal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy two tables into targets with modified schemas, reporting each copy's status and any incompatible field."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.mount("office:landing", "us", "indicator_delivery", "survey_returns")
    sandbox.create_dataset("office:proposals", "us")
    delivery_table = "office:landing.indicator_delivery"
    survey_table = "office:landing.survey_returns"
    flat_schema = sandbox.scan(delivery_table).schema
    nested_schema = sandbox.scan(survey_table).schema
    schema_cases = {
        "wider_int": (
            delivery_table,
            _replace_field_type(flat_schema, "ref_year", "bigint"),
        ),
        "extra_column": (
            delivery_table,
            StructType([*flat_schema, StructField("review_note", StringType())]),
        ),
        "lost_column": (delivery_table, _drop_field(flat_schema, "remark")),
        "narrow_int": (
            delivery_table,
            _replace_field_type(flat_schema, "ref_year", "smallint"),
        ),
        "decimal_to_double": (
            delivery_table,
            _replace_field_type(flat_schema, "amount", "double"),
        ),
        "double_to_int": (
            delivery_table,
            _replace_field_type(flat_schema, "obs_value", "bigint"),
        ),
        "extra_required": (
            delivery_table,
            StructType([*flat_schema, StructField("review_note", StringType(), False)]),
        ),
        "lost_nested": (
            survey_table,
            _drop_field(nested_schema, "members.incomes.yearly_pay"),
        ),
        "list_to_scalar": (
            survey_table,
            _replace_field_type(nested_schema, "topic_tags", "string"),
        ),
    }

    def run_case(case: str) -> DataFrame:
        (source, schema), target = schema_cases[case], f"office:proposals.{case}"
        sandbox.declare_table(target, schema)
        refusal = capture_refusal(
            copy_table,
            sandbox,
            source,
            target,
            write_disposition="append",
            detect_schema=False,
        )
        field_path = lit(refusal and refusal.field_path).cast("string")
        return count_rows_with_labels(
            sandbox.scan(target),
            case_name=case,
            status=get_copy_status(refusal),
            field_path=field_path,
        )

    return union_by_name(map_parallel(spark, run_case, schema_cases))


PROPOSAL_OUTCOMES_SQL = """
SELECT case_name, if(field_path IS NULL, 'copied', 'refused') AS status, field_path,
       if(field_path IS NULL, (SELECT count(*) FROM indicator_delivery), 0) AS row_count
FROM (VALUES ('wider_int', NULL), ('extra_column', NULL), ('lost_column', 'remark'), ('narrow_int', 'ref_year'),
             ('decimal_to_double', 'amount'), ('double_to_int', 'obs_value'), ('extra_required', 'review_note'),
             ('lost_nested', 'members.incomes.yearly_pay'), ('list_to_scalar', 'topic_tags')
     ) proposals (case_name, field_path)
"""


def _replace_field_type(schema: StructType, field_path: str, ddl: str) -> StructType:
    new_type = DataType.fromDDL(ddl)
    return map_fields(
        schema,
        lambda path, field: (
            StructField(field.name, new_type) if path == field_path else field
        ),
    )


def _drop_field(schema: StructType, field_path: str) -> StructType:
    return map_fields(schema, lambda path, field: None if path == field_path else field)
