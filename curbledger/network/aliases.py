"""Group street ids and name signatures that are linked in the source data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.functions.names import id_join_key, name_join_key
from curbledger.functions.parsing import parse_integer
from curbledger.operators.components import connected_components
from curbledger.operators.joins import lookup_join


def find_alias_groups(segments: DataFrame, records: DataFrame) -> DataFrame:
    """Return each linked signature with its alias group's minimum street id and size.

    Multiple signatures in a group suggest typos; multiple ids suggest streets that share a name.
    """
    edges = (
        segments.selectExpr(
            f"{parse_integer('k_rechov')} AS street_id", f"{name_join_key()} AS name"
        )
        .union(records.selectExpr("business_k_rechov", name_join_key()))
        .filter("street_id != 0 AND name IS NOT NULL")
        .selectExpr(id_join_key("street_id"), "name")
    )
    nodes = connected_components(edges).selectExpr(
        "*", "IF(startswith(node, '#'), bigint(substring(node, 2)), NULL) AS street_id"
    )
    group_stats = nodes.groupBy("component").agg(
        expr("min(street_id) AS group_id"),
        expr("count(street_id) AS group_street_ids"),
        expr("count_if(street_id IS NULL) AS group_signatures"),
    )
    signatures = nodes.filter("street_id IS NULL").selectExpr(
        "component", "node AS street_signature"
    )
    return lookup_join(signatures, group_stats, ["component"], "inner").drop(
        "component"
    )
