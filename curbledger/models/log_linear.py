"""Log-linear regression for positive targets, such as durations and areas."""

from collections.abc import Mapping

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbledger.operators.joins import lookup_join
from curbledger.storage.scratch import materialize

NUM_HASHED_FEATURES = 2**15

# Shrinkage strength: an effect estimated from this many training rows is shrunk by half.
# Streets get a stronger prior because they are numerous and mostly similar.
FACTOR_PRIOR_ROWS = 1.0
STREET_PRIOR_ROWS = 100.0


def predict_log_linear(
    df: DataFrame, target_col: str, features: Mapping[str, str], street_col: str
) -> DataFrame:
    """Add a finite, positive ``prediction`` of ``target_col``, fitted where ``split`` is "train".

    The log target is modelled by ridge regression on the hashed ``features`` (a mapping of names
    to SQL expressions), plus a shrunken mean residual per ``street_col``. Street effects are
    stored in a lookup table rather than the feature vector, so they scale to any number of
    streets. Unseen values have no effect. If there are no training rows, the prediction is 1.
    """
    feature_exprs = (
        f"coalesce(string({sql}), 'missing') AS {name}"
        for name, sql in features.items()
    )
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=[*features], outputCol="features"
    )
    labelled_df = df.selectExpr("*", f"ln({target_col}) AS label", *feature_exprs)
    hashed_df = materialize(hasher.transform(labelled_df).drop(*features))
    is_training = "split = 'train'"
    training_count = hashed_df.filter(is_training).count()
    if not training_count:
        return hashed_df.selectExpr(*df.columns, "1D AS prediction")

    regression = LinearRegression(
        regParam=FACTOR_PRIOR_ROWS / training_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=30,
        tol=1e-4,
        predictionCol="fitted",
    )
    fitted_df = regression.fit(hashed_df.filter(is_training)).transform(hashed_df)
    street_effects = (
        fitted_df.filter(is_training)
        .groupBy(street_col)
        .agg(
            expr(
                f"sum(label - fitted) / (count(*) + {STREET_PRIOR_ROWS}) AS street_effect"
            )
        )
    )
    return lookup_join(fitted_df, street_effects, [street_col]).selectExpr(
        *df.columns, "exp(fitted + coalesce(street_effect, 0)) AS prediction"
    )
