"""Classifier job: train the high-threat classifier once and reuse the saved model for scoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.functions.times import as_utc
from threatsift.operators import dataset, learning
from threatsift.sources import folders
from threatsift.sources.scratch import materialize

TRAINING_CUTOFF = datetime(2024, 10, 1)


def run_classifier(
    records: DataFrame,
    model_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    retrain: bool = False,
) -> DataFrame:
    """Return each dated record's ``label``, ``is_training`` flag and high-threat ``probability``.

    Uses the model saved in ``model_dir``. If none exists or ``retrain`` is set, a model is first
    trained on the labelled records before ``cutoff`` and saved there.
    """
    spark = records.sparkSession
    is_training = F.isnotnull("label") & (F.col("ts") < F.lit(as_utc(cutoff)))
    examples = learning.build_threat_examples(dataset.dated(records)).select(
        "row_id", is_training.alias("is_training"), "label", "features"
    )
    if retrain or not folders.get_latest_version(spark, model_dir):
        examples = materialize(examples)
        trained_model = learning.train_threat_classifier(examples.filter("is_training"))
        folders.publish_version(spark, model_dir, trained_model.save)
    # Always reload: a freshly trained model has a training summary that references the session.
    model = LogisticRegressionModel.load(folders.resolve_read_path(spark, model_dir))
    return learning.with_threat_probability(examples, model)
