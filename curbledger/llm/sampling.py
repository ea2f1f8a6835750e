"""Bounded stratified sampling of labelled rows for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from curbledger.operators.joins import lookup_join
from curbledger.storage.scratch import materialize


def stratified_sample(df: DataFrame, rows_per_label: int, seed: int) -> DataFrame:
    """Sample up to ``rows_per_label`` rows per non-null ``label``, by lowest ``doc_id`` hash.

    Adds the hash, scaled to [0, 1), as ``draw`` and the label's distinct ``doc_id`` count in the
    input as ``label_rows``. Rows are downsampled using that count before ranking, which avoids
    skew from sending every row of a frequent label to one task.
    """
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2.0**53
    labelled_df = df.filter("label IS NOT NULL AND doc_id IS NOT NULL")
    doc_count = count_distinct("doc_id").alias("label_rows")
    label_counts = materialize(labelled_df.groupBy("label").agg(doc_count))
    downsampled_df = (
        lookup_join(
            labelled_df.withColumn("draw", uniform_hash),
            label_counts,
            ["label"],
            "inner",
        )
        .filter(col("draw") * col("label_rows") < 1.5 * rows_per_label + 10)
        .distinct()
    )
    window_spec = Window.partitionBy("label").orderBy("draw", xxhash64(*df.columns))
    ranked_df = downsampled_df.withColumn("rank", row_number().over(window_spec))
    return ranked_df.filter(col("rank") <= rows_per_label).drop("rank")
