"""Validate fitted models against exact solutions and held-out data."""

from collections import Counter, defaultdict
from itertools import filterfalse, islice

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tests.compare import rows, run_sql, sql_rows
from watchloom.features.sql import RELATION_INIT, USER_METRICS_INIT
from watchloom.models import cold_start, queries
from watchloom.models.sql import NEXT_VIDEO_TRANSITIONS, PAIRS_BY_PERIOD

on_all_inputs = pytest.mark.parametrize(
    "data_dir", ["large_sample", "awkward", "empty"], indirect=True
)


@on_all_inputs
def test_graph_rank_matches_exact_solution(spark, data_dir):
    edges = run_sql(NEXT_VIDEO_TRANSITIONS, data_dir).to_pandas()
    nodes = pd.Index(sorted({*edges.video_id, *edges.next_video_id}))
    transitions = np.zeros((len(nodes), len(nodes)))
    transitions[
        nodes.get_indexer(edges.next_video_id), nodes.get_indexer(edges.video_id)
    ] = edges.transition_share
    uniform = np.ones(len(nodes)) / max(len(nodes), 1)
    expected = np.linalg.solve(
        np.eye(len(nodes))
        - 0.85 * (transitions + np.outer(uniform, ~transitions.any(axis=0))),
        0.15 * uniform,
    )

    actual = (
        queries.video_graph_rank(spark, data_dir).toPandas().sort_values("video_id")
    )
    assert list(actual.video_id) == list(nodes)
    assert list(actual.in_links) == list(np.count_nonzero(transitions, axis=1))
    np.testing.assert_allclose(actual.graph_rank, expected, rtol=1e-3)
    assert actual.graph_rank.sum() == pytest.approx(uniform.sum())


@on_all_inputs
def test_video_effects_match_exact_solution(spark, data_dir):
    pairs = (
        run_sql(RELATION_INIT, data_dir)
        .to_pandas()
        .dropna(subset=["user_id", "video_id"])
    )
    actual = (
        queries.video_effect_fit(spark, data_dir).toPandas().sort_values("video_id")
    )
    raw_stats = pairs.groupby("video_id").mean_percentage_watched.agg(["size", "mean"])
    assert (list(actual.video_id), list(actual.viewers)) == (
        list(raw_stats.index),
        list(raw_stats["size"]),
    )
    np.testing.assert_allclose(actual.raw_fraction, raw_stats["mean"])

    users = pd.Index(pairs.user_id.unique())
    global_mean = pairs.mean_percentage_watched.mean()
    effect_indices = raw_stats.index.get_indexer(pairs.video_id), len(
        raw_stats
    ) + users.get_indexer(pairs.user_id)
    normal_matrix = 5 * np.eye(len(raw_stats) + len(users))
    rhs = np.zeros(len(raw_stats) + len(users))
    for row_indices in effect_indices:
        np.add.at(rhs, row_indices, pairs.mean_percentage_watched - global_mean)
        for col_indices in effect_indices:
            np.add.at(normal_matrix, (row_indices, col_indices), 1)
    expected = global_mean + np.linalg.solve(normal_matrix, rhs)[: len(raw_stats)]
    np.testing.assert_allclose(actual.adjusted_fraction, expected, atol=1e-4, rtol=0)


def split_by_period(data_dir):
    """Return each user's training videos and the (user, video) pairs watched after the training period."""
    training_videos = defaultdict(set)
    holdout_pairs = set()
    for user, video, _, is_training, is_holdout in sql_rows(PAIRS_BY_PERIOD, data_dir):
        if is_training:
            training_videos[user].add(video)
        if is_holdout:
            holdout_pairs.add((user, video))
    return training_videos, holdout_pairs


def most_watched_lists(videos_by_user):
    viewer_counts = Counter(
        video for videos in videos_by_user.values() for video in videos
    )
    ranked = sorted(viewer_counts, key=lambda video: (-viewer_counts[video], video))
    recommendations = {
        user: list(islice(filterfalse(seen.__contains__, ranked), 10))
        for user, seen in videos_by_user.items()
    }
    return {user: videos for user, videos in recommendations.items() if videos}


def pairs_in(videos_by_user):
    return {
        (user, video) for user, videos in videos_by_user.items() for video in videos
    }


def test_cold_start_model_ignores_held_out_labels_and_scores_new_videos(
    spark, warehouse
):
    def fit_and_predict(*examples):
        schema = "vector array<double>, observed_fraction double, held_out boolean"
        cold_start.fit(warehouse, spark.createDataFrame(examples, schema), width=2)
        new_videos_df = spark.createDataFrame(
            [([0.25, 0.75],), ([9.0, -8.0],)], "vector array<double>"
        )
        return [
            fraction
            for (fraction,) in rows(
                cold_start.predict(new_videos_df, cold_start.load(warehouse))
            )
        ]

    training = [
        ([fraction, 1 - fraction], fraction, False)
        for fraction in np.linspace(0, 1, 40).tolist()
    ]
    held_out_or_unlabeled = [
        ([0.25, 0.75], 1.0, True),
        ([0.25, 0.75], None, False),
    ] * 20
    assert fit_and_predict(*held_out_or_unlabeled) == [0.5, 0.5]
    assert fit_and_predict(*training, *held_out_or_unlabeled) == pytest.approx(
        [0.25, 1.0], abs=0.01
    )
