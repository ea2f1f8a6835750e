"""Row-level helpers built entirely from native Spark expressions.

Each function takes column names or SQL expressions and returns a SQL expression for use in
``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. SQL strings can be nested in SQL
lambdas, and a whole projection is sent to the JVM in one call instead of one call per operator.
"""
