"""Predict a work's citations from its age, topic and team, using ridge regression on log citation counts.

Categorical features are hashed into a fixed number of buckets, so the normal equations are computed in one pass.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    get,
    lit,
    log1p,
    sqrt,
    unix_date,
    when,
)

from citelake.functions.documents import (
    authorship_count,
    first_institution,
    work_columns,
)
from citelake.functions.numbers import PLAIN_DIGITS_PATTERN, zero_if_negative
from citelake.learning.holdout import Predictions, is_held_out
from citelake.scaling.grouping import one_copy_per_key, filter_not_null
from citelake.sources.scratch import StagedFrame, stage

log = logging.getLogger(__name__)

CATEGORY_HASH_BUCKETS = {"field": 128, "topic": 512, "institution": 256}

# The L2 penalty shrinks each category's coefficient toward 0 as much as adding this many average works would.
PRIOR_WORKS = 10

_DAYS_PER_YEAR = 365.25


def _get_eligible_works(corpus: DataFrame) -> DataFrame:
    eligible = filter_not_null(corpus, "publication_date").filter(
        col("cited_by_count").rlike(PLAIN_DIGITS_PATTERN)
    )
    works = eligible.select(
        *work_columns("work_id", "field", "topic"),
        first_institution(get("authorships", 0)).alias("institution"),
        log1p(authorship_count()).alias("log_team"),
        unix_date("publication_date").alias("day"),
        is_held_out().alias("is_holdout"),
        log1p(col("cited_by_count").try_cast("long")).alias("actual_log"),
    )
    return one_copy_per_key(works, "work_id")


def _fit_predict(works: StagedFrame) -> DataFrame:
    age = zero_if_negative(works.metrics["last_day"] - col("day")) / _DAYS_PER_YEAR
    works_with_age = works.rows.withColumns({"age": age, "log_age": log1p(age)})
    hashers = [
        FeatureHasher(
            inputCols=[name], outputCol=f"{name}_slots", numFeatures=num_buckets
        )
        for name, num_buckets in CATEGORY_HASH_BUCKETS.items()
    ]
    feature_cols = [
        "age",
        "log_age",
        "log_team",
        *(hasher.getOutputCol() for hasher in hashers),
    ]
    regression = LinearRegression(
        labelCol="actual_log",
        predictionCol="predicted_log",
        solver="normal",
        standardization=False,
        regParam=PRIOR_WORKS / works.metrics["training"],
    )
    pipeline = Pipeline(
        stages=[
            *hashers,
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            regression,
        ]
    )
    return pipeline.fit(works_with_age.filter("NOT is_holdout")).transform(
        works_with_age
    )


def predict_log_citations(corpus: DataFrame) -> Predictions:
    """Return the actual and predicted ln(1 + citations) of each dated work with a digits-only citation count.

    A large positive residual indicates an outperforming work. The score is the RMSE on the holdout set.
    """
    is_holdout = col("is_holdout")
    works = stage(
        _get_eligible_works(corpus),
        training=count_if(~is_holdout),
        last_day=F.max("day"),
    )
    if works.metrics["training"]:
        predictions = _fit_predict(works)
    else:
        predictions = works.rows.withColumn("predicted_log", lit(None).cast("double"))
    rmse = sqrt(avg(when(is_holdout, (col("actual_log") - col("predicted_log")) ** 2)))
    result = stage(
        predictions.select("work_id", "is_holdout", "actual_log", "predicted_log"),
        error=rmse,
    )
    log.info(
        "citations learned from %d works; holdout error %s",
        works.metrics["training"],
        result.metrics["error"],
    )
    return Predictions(result.rows, result.metrics["error"])
