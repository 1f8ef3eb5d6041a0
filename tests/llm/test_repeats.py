"""Tests for induced sorting and repeated-substring removal against brute-force references."""

import hashlib
import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, with_doc_ids, random_text, table
from watchloom.llm import induced_sorting, queries
from watchloom.llm.inputs import DOCUMENTS
from watchloom.llm.repeats import remove_repeats


def brute_force(docs, min_bytes):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    window_counts = Counter(
        hash(data[i : i + min_bytes])
        for _, data in encoded
        for i in range(len(data) - min_bytes + 1)
    )
    for doc_id, data in encoded:
        removed = np.zeros(len(data), bool)
        for i in range(len(data) - min_bytes + 1):
            if window_counts[hash(data[i : i + min_bytes])] > 1:
                removed[i : i + min_bytes] = True
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        spans = tuple(zip(boundaries[::2], boundaries[1::2], strict=True))
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~removed
        ].tobytes()


def assert_matches_brute_force(spark, docs, min_bytes, **size_options):
    result = remove_repeats(
        table(spark, docs), min_bytes=min_bytes, **size_options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert Counter(actual) == Counter(brute_force(docs, min_bytes))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 4), max_size=40), st.integers(1, 4))
def test_suffix_array_and_lcp_match_brute_force(symbols, repeats):
    text = [*symbols * repeats, 0]
    suffix_array = induced_sorting.build_suffix_array(np.array(text, np.int16))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    predecessors, plcp = induced_sorting.compute_permuted_lcp(
        np.array(text, np.int16), suffix_array
    )
    for prev, start in pairwise(suffix_array):
        assert (predecessors[start], plcp[start]) == (
            prev,
            len(commonprefix([text[prev:], text[start:]])),
        )


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(2)
    at_threshold, below_threshold, within_doc, cross_doc, duplicate = (
        random_text(rng, 100) for _ in range(5)
    )
    texts = [
        *(f"{marker}{at_threshold[:200]}{marker}" for marker in "<>"),
        *(f"{marker}{below_threshold[:199]}{marker}" for marker in "<>"),
        f"{within_doc} {random_text(rng, 40_000)} {within_doc}",
        cross_doc[:150],
        cross_doc[150:300],
        cross_doc[:300],
        "a" * 200,
        "b" * 201,
        "é" * 20_000,
        "xyz" * 67,
        "uvw" * 68,
        "\x00" * 300,
    ]
    docs = with_doc_ids([*EDGE_CASE_TEXTS, *texts]) + [
        (50, duplicate),
        (50, duplicate),
        (50, random_text(rng, 60)),
        (None, duplicate[9:]),
    ]
    assert_matches_brute_force(spark, docs, 200)


def test_splitting_skewed_anchors_preserves_results(spark, no_broadcasts):
    rng = random.Random(3)
    shared_text = random_text(rng, 8)
    texts = [
        f"{random_text(rng, 6, 3)} {shared_text[: rng.randint(20, 60)]} {random_text(rng, 12, 2)}"
        for _ in range(150)
    ]
    assert_matches_brute_force(
        spark,
        with_doc_ids([*texts, *[shared_text] * 30, "ab" * 900]),
        40,
        max_group=3,
        shard_bytes=2000,
    )


def test_passthrough_columns_are_preserved_unless_names_collide(spark):
    docs_df = table(spark, [(1, "text")])
    result = remove_repeats(docs_df, keep=docs_df.columns).first().asDict()
    assert (result["a.b"], result["bytes"], result["spans"], result["kept"]) == (
        "extra",
        "extra",
        [],
        b"text",
    )


def test_handles_empty_input_and_rejects_small_min_bytes(spark):
    assert remove_repeats(table(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        remove_repeats(table(spark, []), min_bytes=8)


def test_sample_data_matches_brute_force(spark, sample_dir):
    docs = DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(docs, 200)
    ]
    assert rows(queries.suffix_array_dedup(spark, sample_dir)) == sorted(expected)
