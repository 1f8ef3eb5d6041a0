"""Test language identification: code lengths against a reference implementation, and held-out accuracy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import get_physical_plan, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, table
from watchloom.llm import queries
from watchloom.llm.inputs import DOCUMENTS
from watchloom.llm.language import fit_languages, identify_languages
from watchloom.llm.texts import Texts

EXAMPLES = [
    ("the cat sat on the mat, and then the rat", "en"),
    ("the cat", "en"),
    ("the cat", "en"),
    ("die Katze saß müde auf der Matte", "de"),
    ("die Katze saß müde auf der Matte", "lb"),
    ("unlabelled", None),
    (None, "fr"),
    ("", "es"),
]


@pytest.fixture(scope="module")
def examples(spark):
    return table(spark, EXAMPLES, "text string, lang string")


@pytest.fixture(scope="module")
def model(examples):
    return fit_languages(examples)


def contexts_and_bytes(text, order=3):
    padded = b"\xff" * order + (text or "").encode()
    return [
        ([padded[pos - k : pos] for k in range(order, -1, -1)], padded[pos])
        for pos in range(order, len(padded))
    ]


def reference_code_length(lang, text):
    counts_by_context, bits = defaultdict(Counter), 0
    for contexts, byte in (
        pair
        for example, example_lang in EXAMPLES
        if example_lang == lang
        for pair in contexts_and_bytes(example)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    for contexts, byte in contexts_and_bytes(text):
        excluded = set()
        for byte_counts in filter(
            None, (counts_by_context[context] for context in contexts)
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
            if byte_counts[byte]:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(model):
    texts = [*EDGE_CASE_TEXTS, "the mat", "Die müde Ratte", "t", "then then then"]
    expected = [
        [reference_code_length(lang, text) for lang in ("de", "en", "lb")]
        for text in texts
    ]
    assert model.code_lengths(Texts.of(pa.array(texts))) == pytest.approx(
        np.array(expected), rel=1e-12
    )


@pytest.mark.parametrize("max_nodes", [10_000, 60])
def test_next_byte_probabilities_sum_to_one(examples, max_nodes):
    model = fit_languages(examples, max_nodes=max_nodes)
    blocks = [model.load(branches).trees.values() for branches in model.blocks]
    assert all(
        sum(len(level.grams) for tree in trees for level in tree.levels) <= max_nodes
        for trees in blocks
    )
    for tree in (tree for trees in blocks for tree in trees):
        for context in (b"the", b"zat", b"\xff\xff\xff", b"???"):
            ngrams = (int.from_bytes(context) << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_model_exceeding_broadcast_limit_matches_reference(spark, examples):
    texts = ["the mat", "Die müde Ratte", "then 漢字 then"]
    docs = table(spark, list(enumerate([*texts, None, ""])))
    predictions_df = identify_languages(
        docs, fit_languages(examples, max_nodes=60), keep=docs.columns
    )
    expected = [
        pytest.approx(
            min(reference_code_length(lang, text) for lang in ("de", "en")), rel=1e-12
        )
        for text in texts
    ]
    assert rows(predictions_df, "doc_id", "code_bits") == list(
        enumerate([*expected, None, None])
    )


def test_handles_edge_cases(spark, model):
    docs = table(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 ?! 🙂"),
            (4, "müde"),
            (4, "müde"),
            (None, "the cat " * 400_000),
        ],
    )
    predictions_df = identify_languages(docs, model, keep=docs.columns)
    assert rows(predictions_df, "doc_id", "lang_pred", "score") == [
        (None, "en", 1),
        *((doc_id, "und", 0) for doc_id in (1, 2, 3)),
        *[(4, "de", pytest.approx(0.5, abs=1e-4))] * 2,
    ]
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_handles_empty_inputs(spark, examples, model):
    assert identify_languages(table(spark, []), model).isEmpty()
    assert rows(
        identify_languages(table(spark, [(1, "a")]), fit_languages(examples.limit(0)))
    ) == [(1, "und", 0, None)]


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    held_out_df = (
        queries.language_id(spark, sample_dir)
        .join(DOCUMENTS.read(spark, sample_dir), "doc_id")
        .filter("held_out")
    )
    assert (
        np.mean(
            [
                predicted == label
                for predicted, label in rows(held_out_df, "lang_pred", "lang")
            ]
        )
        > 0.97
    )
