"""Flatten feed features into raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbledger.functions.json_text import (
    extract_member_json,
    members,
    unescape_json,
    unescape_value,
)
from curbledger.operators.columns import with_columns_evaluated_once


def _with_uppercase_variants(*names: str) -> tuple[str, ...]:
    return tuple(variant for name in names for variant in (name, name.upper()))


# Candidate source attribute names for each bronze segment column, in order of precedence.
SEGMENT_ATTRIBUTES = {
    "oid_rechov": _with_uppercase_variants("oid_rechov"),
    "k_rechov": _with_uppercase_variants("k_rechov", "oid_rechov"),
    "t_shem_rechov": (
        *_with_uppercase_variants("t_shem_rechov", "t_rechov"),
        "shem_rechov",
    ),
    "t_rechov": _with_uppercase_variants("t_rechov"),
    "shem_angli": _with_uppercase_variants("shem_angli"),
    "left_from": _with_uppercase_variants("left_from"),
    "left_to": _with_uppercase_variants("left_to"),
    "right_from": _with_uppercase_variants("right_from"),
    "right_to": _with_uppercase_variants("right_to"),
    "ms_merechov": _with_uppercase_variants("ms_merechov"),
    "ms_lerechov": _with_uppercase_variants("ms_lerechov"),
    "unique_id": ("UniqueId", *_with_uppercase_variants("uniqueid")),
    "date_import_raw": _with_uppercase_variants("date_import"),
    "shape_length": ("Shape_Length", *_with_uppercase_variants("shape_length")),
}


def _coalesce_attributes(names: Sequence[str]) -> str:
    values = ", ".join(f"_attribute['{name}']" for name in names)
    return unescape_value(f"coalesce({values})")


def extract_business_rows(features: DataFrame) -> DataFrame:
    """Replace the escaped ``feature`` column with its ids and its attributes, geometry and full JSON."""

    def member_json(name: str) -> str:
        return f"coalesce({extract_member_json('feature', '_member', name)}, '{{}}')"

    return (
        features.selectExpr("*", f"{members('feature')} AS _member")
        .selectExpr("*", f"{member_json('attributes')} AS _attributes")
        .selectExpr("*", f"{members('_attributes')} AS _attribute")
        .selectExpr(
            "* EXCEPT (feature, _member, _attributes, _attribute)",
            f"{_coalesce_attributes(['id_esek'])} AS business_id",
            f"{_coalesce_attributes(['OBJECTID'])} AS object_id",
            f"{unescape_json('_attributes')} AS attributes_json",
            f"{unescape_json(member_json('geometry'))} AS geometry_json",
            f"{unescape_json('feature')} AS feature_json",
        )
    )


def extract_segment_rows(features: DataFrame) -> DataFrame:
    """Replace the escaped ``feature`` column with a string column per attribute and geometry JSON."""

    def member_json(name: str) -> str:
        return f"coalesce({extract_member_json('feature', '_member', name)}, 'null')"

    empty_values = """('null', '{}', '[]', '""')"""
    paths = extract_member_json("_geometry", "_geometry_member", "paths")
    parsed = (
        features.selectExpr("*", f"{members('feature')} AS _member")
        .selectExpr(
            "*",
            f"{member_json('attributes')} AS _attributes",
            f"{member_json('geometry')} AS _first",
        )
        .selectExpr(
            "*",
            f"IF(_first IN {empty_values}, {member_json('geom')}, _first) AS _stated",
        )
        .selectExpr(
            "*",
            "IF(startswith(_stated, '{'), _stated, '{}') AS _geometry",
            f"{members('_attributes')} AS _attribute",
        )
    )
    flattened = with_columns_evaluated_once(
        parsed,
        **{
            column: _coalesce_attributes(names)
            for column, names in SEGMENT_ATTRIBUTES.items()
        },
    )
    return flattened.selectExpr(
        "*", f"{members('_geometry')} AS _geometry_member"
    ).selectExpr(
        *(column for column in features.columns if column != "feature"),
        *SEGMENT_ATTRIBUTES,
        f"{unescape_json('_geometry')} AS geometry_json",
        f"coalesce(nullif({unescape_json(paths)}, 'null'), '[]') AS paths_json",
        f"IF(_attributes = 'null', '{{}}', {unescape_json('_attributes')}) AS attributes_json",
    )
