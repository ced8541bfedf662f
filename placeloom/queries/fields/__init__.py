"""Queries that profile and normalise the structure, types and roles of raw record fields."""

from pyspark.sql import DataFrame, SparkSession

from placeloom.functions.json_values import JsonValue, with_parsed_json
from placeloom.learning import field_roles
from placeloom.operators import extract, field_audit, schema_inference, schema_profile
from placeloom.operators.layout import FIELD, text_column
from placeloom.plans.combined import build_text_table, build_typed_table
from placeloom.runtime.workspace import new_folder
from placeloom.sources.records import records
from placeloom.sources.tables import Tables


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(Tables(spark, data_dir).lines())


def _load_extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract(_load_records(spark, data_dir))


def partners_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise selling partners into one table, recording each one's source JSON shape."""
    return extract.explode_partners(_load_records(spark, data_dir))


def closures_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise temporary closures into one table, including discarded values."""
    return extract.explode_closures(_load_records(spark, data_dir))


def union_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records to a wide table with one column per key and select some optional fields."""
    wide = build_text_table(
        Tables(spark, data_dir).lines(), new_folder(spark, "combined")
    )
    keys_by_alias = {
        "place_ref": "placeId",
        "place_type": "placeType",
        "is_active": "isActive",
        "info_url": "infoUrl",
        "charge_points": "chargePoints",
    }
    return with_parsed_json(
        wide, "_operator", text_column(wide, FIELD, "operator")
    ).select(
        "line_id",
        "brand",
        *(
            text_column(wide, FIELD, key).alias(name)
            for name, key in keys_by_alias.items()
        ),
        JsonValue.parsed("_operator")["code"].text().alias("operator_code"),
    )


def merged_schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field with its observed JSON types to identify conflicts between files."""
    return schema_profile.field_catalog(_load_records(spark, data_dir))


def schema_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields added, dropped or retyped in each file since the brand's previous file."""
    return schema_profile.schema_drift(_load_records(spark, data_dir))


def typed_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer nested schemas per file, merge them by type widening, and write the typed records."""
    return build_typed_table(
        Tables(spark, data_dir).lines(), new_folder(spark, "typed")
    )


def file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the typed, nested schema of each file independently."""
    type_counts = schema_inference.count_kinds_by_path(_load_records(spark, data_dir))
    return schema_inference.file_schemas(type_counts)


def field_role_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which address and coordinate keys match the name patterns and which don't."""
    return field_audit.role_usage(_load_extracted(spark, data_dir))


def field_role_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer from field values which unrecognised keys should be added to the name patterns."""
    return field_roles.infer_field_roles(_load_extracted(spark, data_dir))


def postal_code_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record's postal code and province, or report why they are missing."""
    provinces = Tables(spark, data_dir).provinces()
    return field_audit.postal_resolution(_load_extracted(spark, data_dir), provinces)


def coordinates_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's coordinates as numbers, regardless of source field names and types."""
    return field_audit.coordinate_resolution(_load_extracted(spark, data_dir))


def address_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask every house number and street field, regardless of its source field name."""
    return field_audit.masked_address_fields(_load_extracted(spark, data_dir))
