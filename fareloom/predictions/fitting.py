"""Helpers for fitting and saving Spark ML pipelines."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.sources.scratch import materialize


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true and 0.0 where it is false or null."""
    return F.coalesce(condition.cast("double"), F.lit(0.0))


def fit_and_save(stages: list, train_df: DataFrame, model_path: str) -> PipelineModel:
    """Fit a pipeline, save it to a new path, and return the saved copy."""
    Pipeline(stages=stages).fit(train_df).save(model_path)
    return PipelineModel.load(model_path)


def with_pseudo_observations(train_df: DataFrame, labels: Sequence[float]) -> DataFrame:
    """Append one zero-filled row per label as a weak prior, so that a model can be fitted even on empty input."""
    pseudo_observations = train_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias("label")
    )
    return train_df.unionByName(pseudo_observations, allowMissingColumns=True).fillna(0)


def fit_classifier(
    train_df: DataFrame,
    label_column: str,
    numeric_columns: Sequence[str],
    model_path: str,
    categorical_columns: Sequence[str] = (),
    num_hash_buckets: int = 128,
) -> PipelineModel:
    """Fit and save a logistic regression model for a boolean label column.

    Iteratively reweighted least squares converges in a few passes, so the fit is cheap on large data
    and does not depend on partitioning. Categorical columns are hashed into ``num_hash_buckets``
    features, so the model size is fixed and unseen values need no special handling. Values that
    collide share a coefficient, so allow several buckets per distinct value.
    """
    labelled_df = train_df.select(
        F.col(label_column).cast("double").alias("label"),
        *numeric_columns,
        *categorical_columns
    )
    labelled_df = materialize(with_pseudo_observations(labelled_df, [0.0, 1.0]))
    hashing_stages = [
        FeatureHasher(
            numFeatures=num_hash_buckets,
            inputCols=list(categorical_columns),
            outputCol="hashed",
        )
    ]
    stages = [
        *(hashing_stages if categorical_columns else []),
        VectorAssembler(
            inputCols=(
                [*numeric_columns, "hashed"]
                if categorical_columns
                else [*numeric_columns]
            ),
            outputCol="features",
        ),
        GeneralizedLinearRegression(
            family="binomial", regParam=1 / labelled_df.count()
        ),
    ]
    return fit_and_save(stages, labelled_df, model_path)
