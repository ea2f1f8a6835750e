"""Add expensive columns without re-evaluating their expressions."""

from pyspark.sql import DataFrame


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Append columns that are evaluated once per row, however often they are used downstream.

    Predicate pushdown inlines a projection's expressions into the filter, which repeats JSON or
    timestamp parsing for every reference. Spark does not do this with a generator's output.
    """
    struct_fields = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline(array(named_struct({struct_fields})))")
