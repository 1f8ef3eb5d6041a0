"""Test the quality classifier on synthetic mixtures with known classes and on held-out labels."""

import random

import numpy as np
import pytest

from tests.compare import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, with_doc_ids, random_text, table, words
from watchloom.llm import quality, queries
from watchloom.llm.inputs import LABELS


def make_low_quality_text(rng):
    """Generate synthetic low-quality text that is symbol-heavy, all uppercase or repetitive."""
    tokens = words(rng, rng.randint(40, 200))
    return rng.choice(
        [" ## ".join(tokens), " ".join(tokens).upper(), " ".join(tokens[:2] * 40)]
    )


def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark):
    rng = random.Random(12)
    texts = [random_text(rng, rng.randint(40, 200)) for _ in range(900)] + [
        make_low_quality_text(rng) for _ in range(600)
    ]
    features_df = quality.extract_features(table(spark, with_doc_ids(texts)))
    model = quality.fit_quality(
        features_df.filter("doc_id < 400"), features_df, max_examples=1000
    )
    assert model.prior == pytest.approx(0.6, abs=0.06)
    predictions = rows(quality.score_quality(features_df, model), "doc_id", "predicted")
    assert (
        np.mean([predicted == (doc_id < 900) for doc_id, predicted in predictions])
        > 0.98
    )


def test_negative_class_risk_stays_non_negative():
    """With more features than examples, the uncorrected unbiased risk estimate would be unbounded below."""
    rng = np.random.default_rng(0)
    positive, unlabeled = rng.normal(size=(2, 30, 100))
    weights = quality.minimize_risk(positive, unlabeled, prior=0.7)
    assert (
        np.logaddexp(0, unlabeled @ weights).mean()
        - 0.7 * np.logaddexp(0, positive @ weights).mean()
        > -0.02
    )


def test_scores_edge_case_texts_consistently(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 600_000, *EDGE_CASE_TEXTS]
    docs = table(spark, [(None, text) for text in texts])
    features_df = quality.extract_features(docs, keep=docs.columns)
    scored_rows = rows(
        quality.score_quality(
            features_df, quality.fit_quality(features_df, features_df)
        ),
        "text",
        "score",
    )
    assert len(scored_rows) == len(texts)
    assert len(set(scored_rows)) == len(set(texts))
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert dict(scored_rows)[None] == dict(scored_rows)[""]


def test_handles_empty_inputs(spark):
    features_df = quality.extract_features(table(spark, [(1, "text")]))
    assert rows(
        quality.score_quality(
            features_df, quality.fit_quality(features_df.limit(0), features_df)
        )
    ) == [(1, 0.5, 1)]
    assert quality.score_quality(
        features_df.limit(0), quality.fit_quality(features_df, features_df.limit(0))
    ).isEmpty()


def test_held_out_recall_exceeds_threshold_for_each_class(spark, large_sample_dir):
    scored_df = queries.quality_scores(spark, large_sample_dir).join(
        LABELS.read(spark, large_sample_dir), "doc_id"
    )
    held_out_rows = rows(scored_df.filter("held_out"), "quality", "predicted")
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in held_out_rows
                    if true_label == label
                ]
            )
            > 0.97
        )
