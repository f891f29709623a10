"""Models learned from stored messages with MLlib: a threat classifier, term valences and topics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.functions.expressions import constant_array
from threatsift.functions.levels import is_high, nan_to_null
from threatsift.operators.clustering import Corpus
from threatsift.operators.tfidf import Vectorizer, to_clean_text
from threatsift.sources.scratch import checkpoint, materialize_with_metrics

_NUM_HASH_FEATURES = 2**16
_CLASSIFIER_PENALTY = 5.0
_ROWS_PER_TASK = 5_000
_DISTANCE_TOLERANCE = 1e-6


def build_threat_examples(records: DataFrame) -> DataFrame:
    """Replace ``message`` by ``features``, the words that it has, and add a ``label``.

    The label is 1 if the stored score is a high threat, 0 if it is not, and null without a score.
    """
    hashing = HashingTF(
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
        inputCol="words",
        outputCol="features",
    )
    prepared = to_clean_text(records).withColumns(
        {
            "words": F.split("clean_text", r"\s+"),
            "label": is_high(nan_to_null("compound")).cast("int"),
        }
    )
    return hashing.transform(prepared).drop("clean_text", "words")


def train_threat_classifier(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to labelled :func:`threat_examples`, which it reads repeatedly."""
    # One empty example of each class keeps the fit defined when the data lacks a class.
    prior = examples.sparkSession.sql(
        "VALUES ('', 0D), ('', -1D) AS prior(message, compound)"
    )
    columns = ("features", "label")
    training = examples.select(*columns).union(
        build_threat_examples(prior).select(*columns)
    )
    penalty = _CLASSIFIER_PENALTY / training.count()
    regression = LogisticRegression(
        maxIter=30, tol=1e-4, regParam=penalty, standardization=False
    )
    return regression.fit(training)


def with_threat_probability(
    examples: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Replace ``features`` by the ``probability`` of a high threat.

    It is rounded, because the last digits of a distributed fit depend on which task ends first.
    """
    probability = F.round(vector_to_array("probability")[1], 5).alias("probability")
    return model.transform(examples).select(
        *examples.drop("features").columns, probability
    )


def fit_term_valences(
    documents: DataFrame, stop_words: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Ridge regression from term weights to the stored score: one row per vocabulary ``term``.

    It minimises the squared errors plus ``penalty`` times the squared coefficients.
    """
    label = "IF(compound BETWEEN -1 AND 1, compound, NULL) AS label"
    texts, labels = materialize_with_metrics(
        to_clean_text(documents.selectExpr("message", label)),
        size=F.count("label"),
        mean=F.avg("label"),
        spread=F.stddev_pop("label"),
    )
    vectorizer = Vectorizer(texts, stop_words)
    vectors = vectorizer.weigh(vectorizer.count(texts.filter("label IS NOT NULL")))
    training = checkpoint(
        _to_ml_features(vectors, len(vectorizer.terms), "label", "terms")
    )
    coefficients = [0.0] * len(vectorizer.terms)
    intercept = labels["mean"] or 0.0
    if vectorizer.terms and (labels["spread"] or 0.0) > 1e-9:
        # MLlib averages the errors and divides its penalty by the spread of the labels.
        strength = penalty * labels["spread"] / labels["size"]
        ridge = LinearRegression(
            solver="normal", regParam=strength, standardization=False
        )
        model = ridge.fit(training)
        coefficients = model.coefficients.toArray().tolist()
        intercept = model.intercept

    uses = training.selectExpr("explode(terms) AS index").groupBy("index").count()
    fitted = documents.sparkSession.tvf.posexplode(
        constant_array(coefficients, "double")
    )
    return (
        fitted.toDF("index", "coefficient")
        .join(uses, "index", "left")
        .select(
            vectorizer.term("index").alias("term"),
            F.expr("nvl(count, 0) AS training_rows"),
            "coefficient",
            F.lit(float(intercept)).alias("intercept"),
        )
    )


def cluster_topics(corpus: Corpus, topic_count: int = 8, seed: int = 1) -> DataFrame:
    """The k-means ``topic`` of each ``row_id`` with terms, and its ``distance`` to the centre."""
    vectors = corpus.vectors.filter("size(terms) > 0")
    centres = np.zeros((topic_count, max(1, len(corpus.vectorizer.terms))))
    if corpus.vectorizer.terms and topic_count > 1:
        # The starting centres are drawn by position, so the layout must not depend on the cluster.
        # Tasks grow both in number and in size: some 24,000 of them for 100 billion rows.
        tasks = int((corpus.size / _ROWS_PER_TASK) ** 0.6) + 1
        arranged = vectors.repartition(tasks, "id").sortWithinPartitions("id")
        features = checkpoint(_to_ml_features(arranged, centres.shape[1], "copies"))
        model = KMeans(k=topic_count, seed=seed, weightCol="copies").fit(features)
        centres = np.resize(model.clusterCenters(), centres.shape)

    while True:
        assigned = _assign_topics(vectors, centres, centres)
        means, sizes = _topic_means(assigned, centres.shape)
        outlier = (
            None if sizes.all() else assigned.orderBy(F.desc("distance"), "id").first()
        )
        if outlier is None or outlier.distance < _DISTANCE_TOLERANCE:
            return corpus.label_rows(
                _assign_topics(vectors, centres, means).select(
                    "id", "topic", "distance"
                )
            )
        # A topic that won no row starts again from the row that is served worst.
        centres[sizes.argmin()] = np.bincount(
            outlier.terms, outlier.weights, centres.shape[1]
        )


def _to_ml_features(vectors: DataFrame, size: int, *kept: str) -> DataFrame:
    """Some columns and, as ``features``, MLlib's sparse vectors. Arrow only relabels their type."""
    layout = f"struct(0Y AS type, {size} AS size, terms AS indices, weights AS values) AS features"
    schema = vectors.select(*kept).schema.add("features", VectorUDT())
    return vectors.selectExpr(*kept, layout).mapInArrow(lambda batches: batches, schema)


def _assign_topics(
    vectors: DataFrame, centres: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add the ``topic`` of the nearest centre, and the ``distance`` to that topic's mean."""

    def nearest(indices: pa.Array, weights: pa.Array) -> pa.Array:
        sizes = indices.value_lengths().to_numpy()
        index = indices.flatten().to_numpy()
        weight = weights.flatten().to_numpy()

        def squared_distances(points: np.ndarray) -> np.ndarray:
            products = np.add.reduceat(
                points[:, index] * weight, np.cumsum(sizes) - sizes, axis=1
            )
            return np.maximum(
                1 + (points * points).sum(axis=1)[:, None] - 2 * products, 0
            )

        topic = squared_distances(centres).round(12).argmin(axis=0)
        distance = np.sqrt(squared_distances(means)[topic, np.arange(len(topic))])
        return pa.StructArray.from_arrays(
            [topic.astype(np.int32), distance], ["topic", "distance"]
        )

    result = F.arrow_udf(nearest, "struct<topic: int, distance: double>")(
        "terms", "weights"
    )
    return vectors.select("*", F.inline(F.array(result)))


def _topic_means(
    assigned: DataFrame, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """The mean vector and number of rows of each topic. An extra term of weight 1 counts rows."""
    entries = (
        f"inline(arrays_zip(array_append(terms, {shape[1]}), array_append(weights, 1D)))"
        " AS (index, weight)"
    )
    totals = assigned.selectExpr("topic", "copies", entries).groupBy("topic", "index")
    topic, index, total = totals.agg(F.expr("sum(copies * weight)")).toArrow().columns
    sums = np.zeros((shape[0], shape[1] + 1))
    sums[topic.to_numpy(), index.to_numpy()] = total.to_numpy()
    return sums[:, :-1] / np.maximum(sums[:, -1:], 1), sums[:, -1]
