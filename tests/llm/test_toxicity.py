import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from tests.llm import corpus
from threatsift.llm import stages
from threatsift.llm.arrays import ByteStrings
from threatsift.llm.ordinal import DesignMatrix, fit_cumulative_link
from threatsift.llm.tables import read_table
from threatsift.llm.toxicity import SeverityModel

SEPARATORS = [" ", "\u00a0", "” “", "—\u3000"]
GRADES_SCHEMA = "doc_id long, grade int"
# Synthetic insult stems for grades 1 to 3. The test appends a unique suffix to each occurrence.
STEMS_BY_GRADE = {1: "grumph", 2: "snarlo", 3: "vexxit"}


def test_ordinal_regression_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 0.0, 1.0, -1.5])
    thresholds = np.array([-0.5, 1.0, 2.5])
    features = rng.random((20_000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    design = DesignMatrix(*np.nonzero(features), np.ones(features.sum()))
    fitted_params = fit_cumulative_link(design, grades, np.arange(4) < 3, penalty=1.0)
    assert np.r_[fitted_params] == pytest.approx(np.r_[weights, thresholds], abs=0.1)


def test_predicts_grades_for_held_out_texts(spark):
    rng = random.Random(0)
    grades = {i: rng.choice([0, 0, 0, 1, 2, 3]) for i in range(900)}
    texts = {
        i: corpus.generate_text(rng, rng.randrange(5, 80))
        + (f" {STEMS_BY_GRADE[grade].title()}{i}!" if grade else "")
        for i, grade in grades.items()
    }
    labels = [(i, grade) for i, grade in grades.items() if i < 600] + [
        (None, 3),
        (5, None),
        (-9, 2),
    ]
    texts[900], grades[900] = corpus.generate_text(rng, 30_000) + " vexxitish", 3
    rows = [
        *texts.items(),
        *[(None, text) for text in corpus.EDGE_CASE_TEXTS],
        (0, texts[0]),
    ]
    docs = corpus.documents(spark, rows)
    model = SeverityModel.fit(
        docs, spark.createDataFrame(labels, GRADES_SCHEMA), max_examples=500
    )

    scored = model.score(docs).collect()
    assert len(scored) == len(rows)
    assert all(row.toxic == (grades.get(row.doc_id, 0) > 0) for row in scored)
    assert all(round(row.severity) == grades[row.doc_id] for row in scored[600:900])
    non_toxic_df = model.keep_harmless(docs)
    assert non_toxic_df.columns == docs.columns
    assert non_toxic_df.count() == sum(not row.toxic for row in scored)


def test_fit_raises_when_not_converged():
    design = DesignMatrix(np.arange(4), np.zeros(4, int), np.array([0.0, 0, 1, 1]))
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_cumulative_link(
            design, np.array([0, 0, 1, 1]), np.array([True]), 0.1, max_steps=2
        )


@pytest.fixture(scope="module")
def held_out(spark, data_root):
    """Fit the pipeline's model on 75% of the sample and return it with the labelled holdout set."""
    data_dir = f"{data_root}/sf0.1"
    docs = read_table(spark, data_dir, "documents")
    grades = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = stages.severity_model(spark, docs.filter("doc_id % 4 > 0"), data_dir)
    return model, docs.join(grades.filter("doc_id % 4 = 0"), "doc_id")


def test_held_out_precision_and_recall_on_sample_corpus(held_out):
    model, docs = held_out
    metric_exprs = (
        "avg(int(toxic)) FILTER (WHERE grade = 1)",
        "avg(grade) FILTER (WHERE toxic)",
    )
    recall, precision = model.score(docs).selectExpr(*metric_exprs).first()
    assert recall > 0.9 and precision > 0.9


def test_unicode_separators_do_not_change_scores(held_out):
    model, docs = held_out
    variant_dfs = (
        docs.withColumn("text", F.replace("text", F.lit(" "), F.lit(sep)))
        for sep in SEPARATORS
    )
    scored_dfs = (model.score(df).select("doc_id", "p_toxic") for df in variant_dfs)
    baseline, *variant_scores = (dict(df.collect()) for df in scored_dfs)
    assert variant_scores == [baseline] * len(variant_scores)


def test_scores_match_reference_implementation(held_out):
    model, docs = held_out
    weights = dict(
        zip(model.terms.tolist(), model.weights[:-1].reshape(-1, 3).tolist())
    )

    @cache
    def extract_terms(word):
        word_hash = ByteStrings.of(pa.array([word])).hashes(
            np.array([0]), np.array([len(word)])
        )
        stems = (
            word[:size].rjust(8, b"\0") for size in (4, 5, 6, 8) if len(word) >= size
        )
        return [
            int.from_bytes(term, "little", signed=True)
            for term in (word_hash.tobytes(), *stems)
        ]

    for row in model.score(docs).collect():
        words = regex.findall(
            r"[\p{L}\p{M}\p{N}\x00-\x08\x0e-\x1f\x7f]+", row.text.lower()
        )
        score = model.weights[-1] * math.log((len(words) + 256) / 512)
        for term, count in Counter(
            term for word in words for term in extract_terms(word.encode())
        ).items():
            score += sum(
                w
                for w, min_count in zip(weights.get(term, ()), (1, 2, 4))
                if count >= min_count
            )
        assert row.severity == pytest.approx(
            1 / (1 + math.exp(model.thresholds[0] - score))
        )


@pytest.mark.parametrize(
    "texts, known", [({}, []), ({1: "a"}, []), ({1: "a", 2: None}, [(1, 0)])]
)
def test_predicts_non_toxic_without_toxic_training_examples(spark, texts, known):
    docs = corpus.documents(spark, texts)
    scored = SeverityModel.fit(docs, spark.createDataFrame(known, GRADES_SCHEMA)).score(
        docs
    )
    assert [(row.severity, row.toxic) for row in scored.collect()] == [
        (0, False)
    ] * len(texts)
