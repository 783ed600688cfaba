"""Headline sentiment classification with naive Bayes, trained on hand-labelled data."""

import datetime as dt
import uuid

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from barmill.functions.sql import with_exprs
from barmill.models.registry import ModelRegistry

MODEL_NAME = "sentiment"
IS_LABELLED = "sentiment IN (-1, 0, 1)"
_TERM_BUCKETS = 2**16


def prepare_headlines(headlines: DataFrame, cutoff: dt.date) -> DataFrame:
    """Drop null titles, deduplicate, and flag labelled headlines published before ``cutoff`` as ``in_training``."""
    in_training = f"({IS_LABELLED} AND published_at < TIMESTAMP_NTZ '{cutoff}') IS TRUE AS in_training"
    return (
        headlines.filter("title IS NOT NULL")
        .selectExpr("headline_id", "title", "sentiment", in_training)
        .distinct()
    )


def train_sentiment(headlines: DataFrame, registry: ModelRegistry) -> int:
    """Fit on the ``in_training`` headlines, log the accuracy on the held-out labelled ones, and return the version."""
    train_df = headlines.filter("in_training")
    artifact_path = None
    classes = sorted(
        row.sentiment for row in train_df.select("sentiment").distinct().collect()
    ) or [0]
    if len(classes) > 1:
        artifact_path = f"{MODEL_NAME}/artifacts/{uuid.uuid4().hex}"
        label_expr = f"array_position({_array_literal(classes)}, sentiment) - 1"
        examples = with_exprs(
            _with_features(train_df, _TERM_BUCKETS), {"label": label_expr}
        )
        NaiveBayes(smoothing=0.5).fit(examples).save(f"{registry.root}/{artifact_path}")
    version = registry.register(
        MODEL_NAME,
        {"classes": classes, "term_buckets": _TERM_BUCKETS, "artifact": artifact_path},
    )

    test_predictions = predict_sentiment(
        headlines.filter(f"{IS_LABELLED} AND NOT in_training"), registry, version
    )
    metrics = test_predictions.selectExpr(
        "count(1) AS test_headlines", "avg(INT(predicted = sentiment)) AS test_accuracy"
    )
    registry.log_metrics(MODEL_NAME, version, metrics.first().asDict())
    return version


def predict_sentiment(
    headlines: DataFrame, registry: ModelRegistry, version: int | None = None
) -> DataFrame:
    """Add a ``predicted`` sentiment column based only on the title."""
    metadata = registry.load(MODEL_NAME, version)
    if metadata["artifact"] is None:
        return with_exprs(headlines, {"predicted": str(metadata["classes"][0])})
    model = (
        NaiveBayesModel.load(f"{registry.root}/{metadata['artifact']}")
        .setProbabilityCol("")
        .setRawPredictionCol("")
    )
    predictions = model.transform(_with_features(headlines, metadata["term_buckets"]))
    return predictions.selectExpr(
        *headlines.columns,
        f"{_array_literal(metadata['classes'])}[INT(prediction)] AS predicted",
    )


def _array_literal(classes: list[int]) -> str:
    return f"array({', '.join(map(str, classes))})"


def _with_features(headlines: DataFrame, buckets: int) -> DataFrame:
    """Add hashed unigram and bigram features. Bigrams are needed to tell "lifts profit" from "lifts losses"."""
    tokens = r"regexp_extract_all(lower(title), r'[\p{L}\p{M}\p{N}]+', 0)"
    bigrams = "transform(_words, (word, i) -> concat(word, ' ', get(_words, i + 1)))"
    terms_df = with_exprs(
        with_exprs(headlines, {"_words": tokens}),
        {"_terms": f"concat(_words, array_compact({bigrams}))"},
    )
    return HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=buckets, binary=True
    ).transform(terms_df)
