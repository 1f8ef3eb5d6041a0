"""Test the FM-index and benchmark decontamination against brute-force implementations."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import get_physical_plan, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, with_doc_ids, random_text, table
from watchloom.llm import arrays, queries
from watchloom.llm.decontamination import find_contamination
from watchloom.llm.fm_index import FmIndex
from watchloom.llm.inputs import BENCHMARK, DOCUMENTS

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in docs:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_item_ids))
        ), 0 < len(words) <= 20 * len(matched_positions)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=80),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(sequence, phrase):
    index = FmIndex(np.array([*sequence, 0]), sample_every=5)
    encoded_phrase = np.array(
        [symbol if symbol in sequence else -1 for symbol in phrase]
    )
    positions = index.locate(
        arrays.concat_ranges(
            *index.search(
                encoded_phrase, np.array([len(phrase)]), np.array([len(phrase)])
            )
        )
    )
    assert sorted(positions) == [
        pos
        for pos in range(len(sequence))
        if sequence[pos : pos + len(phrase)] == phrase
    ]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 900, "block_bytes": 400}],
    ids=["whole", "shards and blocks"],
)
def test_edge_cases_match_brute_force(spark, sizes):
    rng = random.Random(1)
    passage = random_text(rng, 30)
    short_passage = random_text(rng, 14)
    items = [
        (9, passage),
        (10, passage),
        (10, passage),
        (2, short_passage),
        (3, "漢字 🙂"),
        (4, "la " * 40),
        (None, "12, 34"),
    ]
    items += [(5, None), (6, ""), (7, "?!")]
    halves = " ".join(short_passage.split()[:7]), " ".join(short_passage.split()[7:])
    texts = [
        passage.upper().replace(" ", ",\n"),
        *halves,
        "la " * 5000,
        f"{random_text(rng, 100_000)} {short_passage} {passage}",
    ]
    docs = with_doc_ids([*EDGE_CASE_TEXTS, *texts, " ".join(passage.split()[:12])]) + [
        (None, short_passage),
        (40, short_passage),
        (40, short_passage),
    ]

    result_rows = find_contamination(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA), **sizes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result_rows
    ]
    assert Counter(actual) == Counter(brute_force(docs, items))


def test_removes_overlapping_matches_as_single_span(spark):
    docs = table(spark, [(1, "Ça: one two, three! four ONE two"), (2, None)])
    result_df = find_contamination(
        docs,
        table(spark, [(1, "one two"), (2, "two three")], ITEMS_SCHEMA),
        keep=docs.columns,
    )
    assert rows(result_df, "doc_id", "spans", "clean_text") == [
        (1, [(5, 19), (26, 33)], "Ça: ! four "),
        (2, [], None),
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs = table(spark, with_doc_ids(["hit" + " miss" * 19, "hit" + " miss" * 20]))
    assert rows(
        find_contamination(docs, table(spark, [(1, "hit")], ITEMS_SCHEMA)),
        "doc_id",
        "contaminated",
    ) == [
        (0, True),
        (1, False),
    ]


def test_handles_empty_inputs(spark):
    docs = table(spark, [(1, "a b")])
    items = table(spark, [(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(docs.limit(0), items).isEmpty()
    assert rows(find_contamination(docs, items.limit(0)), "n_words", "n_hit") == [
        (2, 0)
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    docs = DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force(
            docs, BENCHMARK.read(spark, sample_dir).collect()
        )
    ]
    assert any(row[-1] for row in expected)
    assert rows(queries.benchmark_decontamination(spark, sample_dir)) == sorted(
        expected
    )
