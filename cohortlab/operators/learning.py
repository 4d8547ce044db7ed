"""Small models, fitted with Spark ML on all rows and returned as plain column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    floor,
    lit,
    posexplode,
    stddev_pop,
    struct,
)

from cohortlab.functions.numeric import safe_divide
from cohortlab.operators.ordering import running_total

_ROWS_PER_TASK = 500_000
_MIN_TASKS = 8
_KMEANS_STARTS = 10

# Distributed floating-point sums vary slightly between runs. Round fitted parameters to hide this.
_DECIMAL_PLACES = 7


def _prepare_training_data(
    df: DataFrame, key: str, num_rows: int, features: Sequence[Column]
) -> DataFrame:
    """Add the ``features`` vector, partitioning and sorting by key so that fits are reproducible."""
    num_partitions = max(_MIN_TASKS, math.ceil(num_rows / _ROWS_PER_TASK))
    partitioned = df.repartition(num_partitions, key).sortWithinPartitions(key)
    return partitioned.withColumn("features", array_to_vector(array(*features)))


def standardise(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over ``df``. Constant features become 0."""
    stats = (struct(F.min(f) < F.max(f), avg(f), stddev_pop(f)) for f in features)
    return [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (has_variance, mean, stddev) in zip(
            features, df.agg(*stats).first(), strict=True
        )
    ]


def kmeans_cluster(
    df: DataFrame, key: str, features: Sequence[Column], k: int, seed: int
) -> Column:
    """Return the row's k-means cluster, numbered from 0 by ascending centroid coordinate sum.

    There are fewer than ``k`` clusters only if there are fewer distinct points. A fit that leaves a
    cluster empty is retried with another seed; ``ArithmeticError`` is raised if all attempts fail.
    """
    num_rows, num_distinct = df.agg(count("*"), count_distinct(*features)).first()
    k = min(k, num_distinct)
    if k < 2:
        return lit(0)
    training = _prepare_training_data(df, key, num_rows, features)
    for attempt in range(_KMEANS_STARTS):
        # An extreme outlier can consume a whole initialisation step, so run one per centroid.
        model = KMeans(
            k=k, seed=seed + attempt, initSteps=k, maxIter=100, tol=1e-2
        ).fit(training)
        if all(model.summary.clusterSizes):
            break
    else:
        raise ArithmeticError(
            f"{_KMEANS_STARTS} starts each left one of {k} clusters empty"
        )
    centres = sorted(
        (centre.round(_DECIMAL_PLACES).tolist() for centre in model.clusterCenters()),
        key=sum,
    )
    distances = array(
        *(
            sum((f - c) ** 2 for f, c in zip(features, centre, strict=True))
            for centre in centres
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def logistic_score(
    df: DataFrame, key: str, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression on ``df`` and return the probability that ``label_col`` is true.

    If only one class is present, return the positive rate. If ``df`` is empty, return 0.
    """
    num_rows, num_positives = df.agg(count("*"), count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return lit(float(num_positives > 0))
    training = _prepare_training_data(df, key, num_rows, features)
    labelled = training.withColumn("label", col(label_col).cast("double"))
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(labelled)
    weights = model.coefficients.toArray().round(_DECIMAL_PLACES).tolist()
    terms = (
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, _DECIMAL_PLACES)))))


def roc_auc_scores(
    df: DataFrame, scores: Sequence[Column], label_col: str
) -> list[float]:
    """Return the exact ROC AUC of each score in [0, 1], or 0.5 if either class is missing."""
    counts = (
        df.select(label_col, posexplode(array(*scores)).alias("model", "score"))
        .groupBy("model", "score")
        .agg(
            count_if(label_col).alias("hits"), count_if(~col(label_col)).alias("misses")
        )
    )
    ranked = running_total(
        counts, ["model"], ["score"], floor(col("score") * 4096), "misses"
    )
    concordant_pairs = col("hits") * (col("running") - col("misses") / 2)
    auc = safe_divide(
        safe_divide(F.sum(concordant_pairs), F.sum("hits")), F.sum("misses")
    )
    auc_by_model = dict(ranked.groupBy("model").agg(coalesce(auc, lit(0.5))).collect())
    return [auc_by_model.get(model, 0.5) for model in range(len(scores))]
