"""Test BPE against the ``tokenizers`` package and merge trees against a brute-force implementation."""

import hashlib
import os
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import get_physical_plan, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, with_doc_ids, random_text, table
from watchloom.llm import arrays, bpe, queries
from watchloom.llm.inputs import DOCUMENTS
from watchloom.llm.merge_trees import Merges

MERGES = [
    (0, 0, 3),
    (1, 2, 4),
    (3, 3, 5),
    (0, 4, 6),
    (3, 0, 7),
    (2, 1, 8),
    (4, 4, 9),
    (5, 7, 10),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary()


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_VOCABULARY}"
    )

    def round_trip(text):
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return (
            len(token_ids),
            np.array(token_ids, "<u4").tobytes(),
            tokenizer.decode(token_ids, skip_special_tokens=False),
        )

    return round_trip


def merge_by_search(word):
    ranks = {merge[:2]: rank for rank, merge in enumerate(MERGES)}
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], MERGES[rank][2], *word[pos + 2 :]]
    return word


def test_merges_leftmost_lowest_rank_pair_first():
    rng = random.Random(9)
    words = [rng.choices([0, 0, 1, 2], k=length) for length in [*range(140)] * 5]
    merged, offsets = Merges(MERGES).apply(
        np.concatenate(words), arrays.lengths_to_offsets([len(word) for word in words])
    )
    assert [merged[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(merge_by_search, words)
    )


def test_edge_cases_match_reference_tokenizer(spark, vocabulary, expected):
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's IT'S we'll'd ''s 'S İ ǅ ẞ ² ½ Ⅷ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}",
        "a\N{NO-BREAK SPACE}b\N{EM SPACE}c\x1cd\x85e\N{ZERO WIDTH SPACE}f",
        "<|startoftext|>a<|endoftext|><|endoftext|> <|ENDOFTEXT|> !<|startoftext|",
        "<|endoftext|>\N{COMBINING LONG SOLIDUS OVERLAY}",
        " ".join(
            f"a{chr(code_point)}1"
            for code_point in [*range(0x3400), *range(0xE000, 0x20000, 7)]
        ),
        "a" * 30_000 + "".join(rng.choices("etaoin", k=30_000)),
        random_text(rng, 400_000),
    ]
    docs = table(spark, with_doc_ids(texts) + [(None, "twice"), (None, "twice")])
    encoded_df = bpe.encode(docs, vocabulary, keep=docs.columns)
    decoded_rows = bpe.decode(encoded_df, vocabulary, keep=encoded_df.columns).collect()
    assert len(decoded_rows) == len(texts) + 2
    for row in decoded_rows:
        assert (row.n_tokens, row.token_ids, row.decoded) == expected(row.text), ascii(
            row.text
        )[:60]
    assert "Exchange" not in get_physical_plan(encoded_df)


@settings(deadline=None, max_examples=300)
@given(text=st.text())
def test_arbitrary_text_matches_reference_tokenizer(vocabulary, expected, text):
    assert b"".join(vocabulary.encode_words(text.encode().split())) == expected(text)[1]


def test_handles_unknown_token_ids_and_empty_input(spark, vocabulary):
    packed_df = table(
        spark,
        [(1, np.array([320, 99_999], "<u4").tobytes()), (2, None)],
        "doc_id int, token_ids binary",
    )
    assert rows(bpe.decode(packed_df, vocabulary)) == [(1, "a</w>"), (2, "")]
    assert bpe.encode(table(spark, []), vocabulary).isEmpty()
    assert rows(
        bpe.encode(table(spark, [(1, None)]), vocabulary, with_decoded=True)
    ) == [(1, 0, b"", "")]


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def test_sample_matches_reference_tokenizer(spark, sample_dir, expected):
    expected_rows = []
    for doc_id, text in (
        DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect()
    ):
        n_tokens, token_ids, decoded = expected(text)
        expected_rows.append(
            (
                doc_id,
                n_tokens,
                hashlib.sha256(token_ids).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest(),
            )
        )
    assert rows(queries.bpe_round_trip(spark, sample_dir)) == sorted(expected_rows)
