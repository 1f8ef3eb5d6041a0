"""Edge case tests for column expressions."""

import random
import statistics
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.made_up import POST_METADATA_ENTRIES, clip, make_df
from watchloom.functions import objects, stats, times
from watchloom.sources.inputs import VIDEO_OBJECTS


def evaluate(spark, schema, inputs, *expressions):
    results = spark.createDataFrame(inputs, schema).select(*expressions).collect()
    return [row[0] if len(expressions) == 1 else tuple(row) for row in results]


def evaluate_pooled_stats(spark, summaries):
    left, right = (
        stats.SampleStats(F.col(f"n{side}"), F.col(f"m{side}"), F.col(f"s{side}"))
        for side in (1, 2)
    )
    schema = "n1 long, m1 double, s1 double, n2 long, m2 double, s2 double"
    return evaluate(
        spark,
        schema,
        summaries,
        stats.pooled_mean(left, right),
        stats.pooled_stddev(left, right),
    )


def test_pooled_stats_match_combined_sample(spark):
    def summarize(values):
        return len(values), statistics.mean(values), statistics.stdev(values)

    rng = random.Random(0)
    sample_pairs = [
        [[rng.gauss(mean, 2) for _ in range(rng.randint(2, 9))] for mean in (0, 5)]
        for _ in range(50)
    ]
    actual = evaluate_pooled_stats(
        spark, [summarize(left) + summarize(right) for left, right in sample_pairs]
    )
    assert actual == [
        pytest.approx(summarize(left + right)[1:]) for left, right in sample_pairs
    ]


def test_undefined_pooled_stats_are_null(spark):
    single_row = (1, 1.0, None, 3, 5.0, 1.0)
    no_rows = (0, 1.0, 1.0, 0, 1.0, 1.0)
    negative_variance = (0, 1.0, 9.0, 2, 1.0, 1.0)
    actual = evaluate_pooled_stats(spark, [single_row, no_rows, negative_variance])
    assert actual == [(4.0, None), (None, None), (1.0, None)]


def test_pooling_large_samples_does_not_overflow(spark):
    assert evaluate_pooled_stats(spark, [(10**12, 0.0, 0.0, 10**12, 2.0, 0.0)]) == [
        pytest.approx((1.0, 1.0))
    ]


def test_strict_least_propagates_nulls(spark):
    least = stats.strict_least(F.col("a"), F.col("b"))
    assert evaluate(
        spark, "a int, b int", [(1, 2), (2, 1), (None, 1), (1, None)], least
    ) == [1, 1, None, None]


def test_parse_compact_date_accepts_only_valid_eight_digit_dates(spark):
    malformed = [
        "2024061",
        "202406011",
        " 20240601",
        "20240601\n",
        "2024-6-1",
        "",
        None,
    ]
    invalid = ["20230229", "20241301", "00000101", *malformed]
    actual = evaluate(
        spark,
        "string",
        ["20240229", *invalid],
        times.parse_compact_date(F.col("value")),
    )
    assert actual == [date(2024, 2, 29)] + [None] * len(invalid)


def test_time_bucket_changes_exactly_at_boundary(spark):
    epsilon = timedelta(microseconds=1)
    for boundary in (datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31)):
        bucket = times.time_bucket(F.col("value"), timedelta(minutes=30))
        before, at, after = evaluate(
            spark,
            "timestamp_ntz",
            [boundary - epsilon, boundary, boundary + epsilon],
            bucket,
        )
        assert before + 1 == at == after


def test_extracts_video_id_and_object_name_from_uri(spark):
    uris = [
        "store://clips/a.mp4",
        "store://clips/.mp4",
        "store://clips/x/é.mp4",
        "store://clips/",
        "store://a.mp4",
    ]
    actual = evaluate(
        spark,
        "string",
        uris,
        objects.video_id_from_uri(F.col("value")),
        objects.object_name(F.col("value")),
    )
    assert actual == [
        ("a", "a.mp4"),
        ("", ".mp4"),
        ("x/é", "x/é.mp4"),
        (None, ""),
        (None, None),
    ]


def test_metadata_key_must_appear_exactly_once(spark):
    cases = [
        POST_METADATA_ENTRIES,
        [*POST_METADATA_ENTRIES, POST_METADATA_ENTRIES[0]],
        POST_METADATA_ENTRIES[1:],
        [("post_id", None), *POST_METADATA_ENTRIES[1:]],
        [],
        None,
    ]
    metadata = F.col("metadata")
    actual_df = make_df(
        VIDEO_OBJECTS, *(clip("v", metadata=entries) for entries in cases)
    ).select(
        objects.metadata_value(metadata, "post_id"),
        objects.has_valid_post_metadata(metadata),
        objects.has_duplicate_post_metadata(metadata),
    )
    missing = (None, False, False)
    expected = [
        ("1", True, False),
        (None, False, True),
        missing,
        (None, True, False),
        missing,
        missing,
    ]
    assert list(map(tuple, actual_df.collect())) == expected
