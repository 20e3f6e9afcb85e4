"""Predict a work's field from its title and tags, using multinomial naive Bayes.

Tokens are hashed, so the model size is fixed, and training and prediction each take one pass over the works.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    when,
)

from citelake.functions.documents import work_columns
from citelake.functions.text import title_words
from citelake.learning.holdout import Predictions, is_held_out
from citelake.scaling.grouping import one_copy_per_key
from citelake.sources.scratch import stage

log = logging.getLogger(__name__)

TOKEN_HASH_BUCKETS = 1 << 16
SMOOTHING = 0.05


def _tokens() -> Column:
    tags = array_distinct(array_compact(coalesce("concepts.id", array())))
    return concat(title_words(col("title")), tags)


def _fit_predict(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    model = Pipeline(
        stages=[
            StringIndexer(
                inputCol="known_field", outputCol="label", handleInvalid="keep"
            ),
            HashingTF(
                inputCol="tokens", outputCol="features", numFeatures=TOKEN_HASH_BUCKETS
            ),
            NaiveBayes(smoothing=SMOOTHING, probabilityCol="", rawPredictionCol=""),
        ]
    ).fit(train_df)
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_field",
        labels=model.stages[0].labelsArray[0],
    )
    return label_decoder.transform(model.transform(inference_df))


def predict_fields(corpus: DataFrame) -> Predictions:
    """Return a `predicted_field` for each `unlabelled` or `holdout` work. The score is the holdout accuracy.

    The model is trained only on the remaining works. If there are none, the predictions are null.
    """
    field = col("field")
    role = (
        when(field.isNull(), "unlabelled")
        .when(is_held_out(), "holdout")
        .otherwise("training")
    )
    projected = corpus.select(
        *work_columns("work_id", "title", "field"), "publication_date", "concepts"
    )
    tokenized = one_copy_per_key(projected, "work_id").select(
        "work_id",
        role.alias("role"),
        field.alias("known_field"),
        _tokens().alias("tokens"),
    )
    is_training = col("role") == "training"
    works = stage(tokenized, training=count_if(is_training))

    inference_df = works.rows.filter(~is_training)
    if works.metrics["training"]:
        predictions = _fit_predict(works.rows.filter(is_training), inference_df)
    else:
        predictions = inference_df.withColumn(
            "predicted_field", lit(None).cast("string")
        )
    accuracy = avg((col("known_field") == col("predicted_field")).cast("int"))
    result = stage(
        predictions.select("work_id", "role", "known_field", "predicted_field"),
        accuracy=accuracy,
    )
    log.info(
        "fields learned from %d works; holdout accuracy %s",
        works.metrics["training"],
        result.metrics["accuracy"],
    )
    return Predictions(result.rows, result.metrics["accuracy"])
