"""Parse, filter and deduplicate business register records to the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbledger.functions import parsing
from curbledger.functions.json_text import (
    extract_member_columns,
    unpin_member,
    unescape_value,
)
from curbledger.functions.names import street_signature
from curbledger.operators.joins import lookup_join
from curbledger.operators.ranking import first_per_key

# Fields in a register feature's attributes JSON.
REGISTER_FIELDS = (
    "id_esek",
    "OBJECTID",
    "k_rechov",
    "shem_rechov",
    "ms_bayit",
    "shimush",
    "shetach",
    "sw_taun_rishui",
    "shem_machzik_rashi",
    "ms_mezahe_machzik_rashi",
    "tr_hakama",
    "date_import",
    "x_coord",
    "y_coord",
)

ATTRIBUTE_COLUMNS = (
    "object_id",
    "business_k_rechov",
    "business_usage",
    "street_name_raw",
    "street_signature",
    "house_number",
    "house_number_int",
    "requires_license",
    "holder_name",
    "holder_identifier",
    "date_import_ts",
    "established_ts",
    "x_coord",
    "y_coord",
    "shetach",
)
RECORD_COLUMNS = (
    "business_id",
    "feature_index",
    *ATTRIBUTE_COLUMNS,
    "business_display_name",
    "geometry_json",
)

# Columns required by matching and settlement. Only these need to be materialized for those steps.
SETTLEMENT_COLUMNS = (
    "business_id",
    "business_k_rechov",
    "business_usage",
    "street_name_raw",
    "street_signature",
    "house_number",
    "house_number_int",
    "holder_name",
    "holder_identifier",
    "x_coord",
    "y_coord",
    "shetach",
    "business_display_name",
    "geometry_json",
)

# The subset that determines payees and amounts, for jobs that output no business details.
AMOUNT_COLUMNS = (
    "business_id",
    "business_k_rechov",
    "business_usage",
    "street_signature",
    "house_number_int",
    "holder_name",
    "x_coord",
    "y_coord",
    "shetach",
)

# Sort columns for selecting the latest version, applied in descending order with nulls last.
VERSION_ORDER = ("date_import_ts", "object_id", "feature_index")


def parse_features(bronze_df: DataFrame) -> DataFrame:
    """Add typed attribute columns to bronze register features without dropping any rows."""
    field_sql = unpin_member
    extract_sql = extract_member_columns(
        "attributes_json", REGISTER_FIELDS, pinned=True
    )
    # Each generator starts a new method in the generated code. Parsing every column after the
    # second generator would produce a method too large for the JVM to JIT-compile.
    attributes_df = bronze_df.selectExpr("*", extract_sql).selectExpr(
        *bronze_df.columns,
        f"{field_sql('id_esek')} AS business_id",
        f"{field_sql('OBJECTID')} AS object_id",
        f"{field_sql('shimush')} AS business_usage",
        f"{field_sql('shem_rechov')} AS street_name_raw",
        f"{field_sql('ms_bayit')} AS house_number",
        f"{field_sql('shem_machzik_rashi')} AS holder_name",
        f"{field_sql('ms_mezahe_machzik_rashi')} AS holder_identifier",
        f"{parsing.parse_integer(unescape_value('_k_rechov'))} AS business_k_rechov",
        f"{parsing.parse_integer(unescape_value('_sw_taun_rishui'), 'INT')} AS requires_license",
        f"{parsing.parse_integer(unescape_value('_tr_hakama'))} AS _founded",
        f"{parsing.strip_unit(field_sql('shetach'))} AS _area",
        f"{unescape_value('_x_coord')} AS _x_coord",
        f"{unescape_value('_y_coord')} AS _y_coord",
        "_date_import",
    )
    return attributes_df.selectExpr(
        "*", extract_member_columns("geometry_json", ["x", "y"])
    ).selectExpr(
        "* EXCEPT (_founded, _area, _date_import, _x_coord, _y_coord, _x, _y)",
        f"{street_signature('street_name_raw')} AS street_signature",
        f"{parsing.parse_integer(parsing.extract_first_digits('house_number'), 'INT')} AS house_number_int",
        f"{parsing.parse_timestamp_ntz('_date_import', parsing.SECOND_TIMESTAMP_PATTERN)} AS date_import_ts",
        f"{parsing.from_epoch_millis('_founded')} AS established_ts",
        f"coalesce({parsing.number('_x')}, {parsing.number('_x_coord')}) AS x_coord",
        f"coalesce({parsing.number('_y')}, {parsing.number('_y_coord')}) AS y_coord",
        f"greatest(0D, {parsing.number('_area')}) AS shetach",
    )


def get_eligible_versions(
    bronze_df: DataFrame, ineligible_usages_df: DataFrame
) -> DataFrame:
    """Return parsed versions with an id, a street name and a usage eligible for compensation.

    Adds a display name: the holder name, or a description if that is blank. Supports streaming.
    """
    valid_df = parse_features(bronze_df).filter(
        "business_id IS NOT NULL AND street_signature != ''"
    )
    excluded_usages_df = ineligible_usages_df.selectExpr("usage_type AS business_usage")
    description_sql = """concat(business_usage, ' - ', street_name_raw, ' ',
        coalesce(house_number, ''), ' (ID: ', business_id, ')')"""
    display_name_sql = (
        f"IF({parsing.is_blank('holder_name')}, {description_sql}, holder_name)"
    )
    return lookup_join(
        valid_df, excluded_usages_df, ["business_usage"], "left_anti"
    ).selectExpr("*", f"{display_name_sql} AS business_display_name")


def deduplicate_versions(
    versions_df: DataFrame, key_columns: Sequence[str] = ("business_id",)
) -> DataFrame:
    """Keep the latest version per key by ``VERSION_ORDER``, regardless of load order."""
    return first_per_key(
        versions_df, key_columns, [f"{column} DESC" for column in VERSION_ORDER]
    )


def build_business_records(
    bronze_df: DataFrame,
    ineligible_usages_df: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest eligible version of each business."""
    columns = dict.fromkeys([*RECORD_COLUMNS, *extra_columns])
    return deduplicate_versions(
        get_eligible_versions(bronze_df, ineligible_usages_df).select(*columns)
    )
