"""Train, save and apply logistic regression models whose features are SQL expressions."""

import json
from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from playframe.functions.sql import literal
from playframe.operators.columns import named, with_columns
from playframe.sources.files import StoragePath
from playframe.sources.scratch import materialize

# L2 regularisation strength: the prior on each standardised coefficient is worth about this many training rows.
_PRIOR_ROWS = 5.0


def one_hot_encode(expr: str, levels: Iterable[str | int | bool]) -> list[str]:
    """Return one SQL indicator per level, set to 1 where ``expr`` equals it. Null and unknown values are all zeros."""
    return [f"double({expr} <=> {literal(level)})" for level in levels]


def min_max_scale(expr: str, low: float, high: float) -> list[str]:
    """Return SQL features for the min-max scaled value and a missing or out-of-range indicator."""
    in_range = f"coalesce({expr} BETWEEN {low} AND {high}, false)"
    return [
        f"if({in_range}, ({expr} - {low}) / {literal(float(high - low))}, 0.5D)",
        f"double(NOT {in_range})",
    ]


def train_classifier(
    df: DataFrame, features: Sequence[str], label: str, path: str
) -> None:
    """Train on rows where the low-cardinality ``label`` is non-null, and save to the new directory ``path``.

    Rows with identical features and label are first aggregated into one weighted example. With fewer than two
    classes, fitting is skipped and only the metadata is saved.
    """
    vector = f"array({', '.join(features)})"
    aggregated = (
        df.filter(f"{label} IS NOT NULL")
        .groupBy(*named(features=vector, name=f"string({label})"))
        .count()
    )
    # Sort so that floating-point sums during training do not depend on the input row order.
    examples = materialize(
        aggregated.sortWithinPartitions("features", "name"), "examples"
    )
    counts = dict(examples.groupBy("name").sum("count").collect())
    labels = sorted(counts)
    if len(labels) > 1:
        examples = with_columns(
            examples, label=f"array_position({_string_array_literal(labels)}, name) - 1"
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=_PRIOR_ROWS / sum(counts.values()), tol=1e-4
        )
        model = estimator.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        model.save(f"{path}/regression")
    StoragePath(df.sparkSession, f"{path}/model.json").create(
        json.dumps({"features": vector, "labels": labels})
    )


def with_predictions(df: DataFrame, path: str) -> DataFrame:
    """Score ``df`` with the model saved at ``path``.

    Adds ``chances``, a map from each training label (as a string) to its probability, and ``likeliest``, the
    predicted label, which is null if there were no training rows.
    """
    metadata = json.loads(
        StoragePath(df.sparkSession, f"{path}/model.json").read_text()
    )
    labels = _string_array_literal(metadata["labels"])
    if len(metadata["labels"]) > 1:
        features_df = with_columns(df, features=metadata["features"]).withColumn(
            "features", array_to_vector("features")
        )
        scored = LogisticRegressionModel.load(f"{path}/regression").transform(
            features_df
        )
        scored = scored.select(
            *df.columns, vector_to_array("probability").alias("chances")
        )
    else:
        scored = with_columns(df, chances=f"array_repeat(1D, size({labels}))")
    predicted_label = (
        f"get({labels}, int(array_position(chances, array_max(chances))) - 1)"
    )
    return with_columns(
        scored, chances=f"map_from_arrays({labels}, chances)", likeliest=predicted_label
    )


def _string_array_literal(labels: Sequence[str]) -> str:
    return f"CAST(array({', '.join(map(literal, labels))}) AS array<string>)"
