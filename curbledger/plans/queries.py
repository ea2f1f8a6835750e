"""Pipeline runs exposed as queries over a directory of input tables.

Each query reports on the tables it wrote. Without ``settings``, it writes to a new database in the
shared directory, so a trial run cannot overwrite production tables.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbledger.gold.loading import load_impact, load_settlement
from curbledger.gold.payouts import build_clustered_payouts, recluster_payouts
from curbledger.gold.schedule import Schedule
from curbledger.gold.settlement import union_model_results, settle
from curbledger.plans.bronze_layer import run_bronze
from curbledger.rules import Policy
from curbledger.session import run_concurrently, create_local_dataframe
from curbledger.silver.closures import DAY_COLUMNS
from curbledger.silver.matching import BUSINESS_COLUMNS
from curbledger.silver.segments import SEGMENT_COLUMNS
from curbledger.sources.deliveries import Deliveries
from curbledger.sources.tables import loaded_before, read_table
from curbledger.storage.scratch import new_scratch_path
from curbledger.table_names import TableNames


class SimulatedFailure(Exception):
    """Raised deliberately to abort a run and test failure recovery."""


def _count_ids(tables: dict[str, DataFrame], *id_columns: str) -> DataFrame:
    count_dfs = (
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {id_column}) AS distinct_ids",
        )
        for (name, df), id_column in zip(tables.items(), id_columns, strict=True)
    )
    return reduce(DataFrame.union, count_dfs)
