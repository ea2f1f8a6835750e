"""Profile a feed's schema: its attribute names, their spelling variants and their JSON types.

When read as text, the string ``"5"`` and the number ``5`` are indistinguishable. Every string,
including keys, is therefore prefixed with a tag so a value's first character identifies its type.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from curbledger.functions.json_text import NUMBER_MARKER, members
from curbledger.operators.columns import with_columns_evaluated_once
from curbledger.storage.scratch import materialize

STRING_TAG = "s"
JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

_JSON_TYPE = f"""CASE
    WHEN key IS NULL THEN 'none'
    WHEN value IS NULL THEN 'null'
    WHEN value IN ('true', 'false') THEN 'boolean'
    WHEN startswith(value, '[') THEN 'array'
    WHEN startswith(value, '{{') THEN 'object'
    WHEN startswith(value, '{STRING_TAG}') AND NOT startswith(value, '{STRING_TAG}{NUMBER_MARKER}') THEN 'string'
    ELSE 'number'
END"""

# Keep only the last occurrence of a duplicate key.
_DEDUPLICATED_ENTRIES = """IF(size(array_distinct(entries.key)) = size(entries), entries,
    filter(entries, (entry, n) ->
        array_position(reverse(entries.key), entry.key) = size(entries) - n))"""


def profile_attributes(features: DataFrame) -> DataFrame:
    """Count the escaped features by top-level attribute (``member``) and ``json_type``.

    Features with no attributes are counted under a null member of type ``none``.
    """
    tagged_json = (
        f"""regexp_replace(feature, r'{JSON_STRING_PATTERN}', '"{STRING_TAG}$1"')"""
    )
    attributes = f"from_json({tagged_json}, '{STRING_TAG}attributes STRING').{STRING_TAG}attributes"
    counts = materialize(
        with_columns_evaluated_once(
            features, entries=f"map_entries({members(attributes)})"
        )
        .selectExpr(
            "feature_index",
            f"posexplode_outer({_DEDUPLICATED_ENTRIES}) AS (place, entry)",
        )
        .select("feature_index", "place", "entry.*")
        .groupBy(
            expr("substring(key, 2) AS member"), expr(f"{_JSON_TYPE} AS json_type")
        )
        .agg(
            expr("count(*) AS features"),
            expr("min(feature_index) AS first_feature_index"),
            expr(f"count_if(rtrim(value) = '{STRING_TAG}') AS blank_strings"),
            expr("count_if(coalesce(place, 0) = 0) AS as_first_member"),
        )
    )
    total_features = counts.agg(F.sum("as_first_member")).first()[0]
    return counts.select(
        "member",
        "json_type",
        "features",
        (col("features") / total_features).alias("share"),
        "first_feature_index",
        "blank_strings",
    )
