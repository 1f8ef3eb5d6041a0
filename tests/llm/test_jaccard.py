"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.compare import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, with_doc_ids, random_text, table, words
from watchloom.llm import jaccard, queries
from watchloom.llm.inputs import DOCUMENTS


def get_shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return (
        {
            tuple(tokens[start : start + size])
            for start in range(max(len(tokens) - size + 1, 1))
        }
        if tokens
        else set()
    )


def find_similar_pairs(shingle_sets, percent):
    for (i, x), (j, y) in combinations(enumerate(shingle_sets), 2):
        if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
            if 100 * (intersection_size := len(x & y)) >= percent * (
                union_size := len(x) + len(y) - intersection_size
            ):
                yield i, j, intersection_size, union_size


def brute_force(docs, size, percent):
    shingle_sets = [get_shingles(text, size) for _, text in docs]
    labels = list(range(len(docs)))
    for i, j, _, _ in find_similar_pairs(shingle_sets, percent):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    min_doc_ids = {}
    for label, (doc_id, _) in zip(labels, docs, strict=True):
        if doc_id is not None:
            min_doc_ids[label] = min(doc_id, min_doc_ids.get(label, doc_id))
    return [
        (doc_id, len(shingles), min_doc_ids.get(label))
        for (doc_id, _), shingles, label in zip(docs, shingle_sets, labels, strict=True)
    ]


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
    return edited


def make_near_duplicates(rng):
    """Yield chains of edited copies, many near the similarity threshold, and short texts from a two-word vocabulary."""
    for length in (12, 30, 60, 150):
        tokens = words(rng, length)
        for _ in range(15):
            yield " ".join(tokens := apply_random_edits(rng, tokens, rng.randint(0, 2)))
    yield from (random_text(rng, rng.randint(1, 7), 2) for _ in range(60))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_edge_cases_match_brute_force(spark, size, percent):
    rng = random.Random(4)
    long_doc = words(rng, 100_000)
    boundary_doc = words(rng, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "x\x00",
        "ÜNÏCÖDÉ ΣΟΦΟΣ 漢字 🙂",
        "12\x0b34",
        *make_near_duplicates(rng),
    ]
    texts += [
        " ".join(tokens)
        for tokens in (
            long_doc,
            apply_random_edits(rng, long_doc, 50),
            boundary_doc,
            boundary_doc[:-1],
            boundary_doc[:-2],
        )
    ]
    docs = with_doc_ids(texts) + [
        (None, "x"),
        (None, "alone"),
        (500, "same row"),
        (500, "same row"),
    ]
    groups_df = jaccard.near_duplicate_groups(table(spark, docs), size, percent)
    assert Counter(rows(groups_df)) == Counter(brute_force(docs, size, percent))


def test_similar_pairs_lists_each_pair_of_distinct_texts_once(spark):
    texts = sorted(set(make_near_duplicates(random.Random(5))))
    pairs_df = jaccard.similar_pairs(
        table(spark, with_doc_ids(texts * 2)), shingle_words=2, percent=70
    )
    assert rows(pairs_df) == list(
        find_similar_pairs([get_shingles(text, 2) for text in texts], 70)
    )


def test_link_counts_include_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *make_near_duplicates(random.Random(7))]
    docs = with_doc_ids(texts + texts[::3]) + [
        (None, "same row"),
        (500, "same row"),
        (500, "same row"),
        (None, None),
    ]
    shingle_sets = [get_shingles(text, 2) for _, text in docs]
    link_counts = Counter(
        i for pair in find_similar_pairs(shingle_sets, 70) for i in pair[:2]
    )
    min_doc_ids = {
        text: doc_id for doc_id, text in reversed(docs) if doc_id is not None
    }
    expected = [
        (doc_id, min_doc_ids[text] if shingle_sets[i] else doc_id, link_counts[i])
        for i, (doc_id, text) in enumerate(docs)
    ]
    assert Counter(
        rows(jaccard.link_counts(table(spark, docs), shingle_words=2, percent=70))
    ) == Counter(expected)


def test_large_near_duplicate_group_avoids_quadratic_comparisons(
    spark, no_broadcasts, monkeypatch
):
    rng = random.Random(6)
    original = words(rng, 200)
    docs = with_doc_ids(
        " ".join(apply_random_edits(rng, original, rng.choice([1, 1, 1, 2, 4])))
        for _ in range(600)
    )
    pair_counts = []
    original_verify = jaccard._Join.verify

    def spy_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._Join, "verify", spy_verify)
    assert rows(
        jaccard.near_duplicate_groups(table(spark, docs), 3, 90)
    ) == brute_force(docs, 3, 90)
    assert sum(pair_counts) < 5 * len(docs)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = [
        (3, "a b c"),
        (2, "A  b c"),
        (2, "A  b c"),
        (None, "a b c"),
        (None, "d"),
        (None, "D"),
        (4, ""),
        (5, None),
    ]
    docs = table(spark, [*docs, (6, "")])
    deduplicated_df = jaccard.drop_near_duplicates(docs, keep=docs.columns)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id") == [(None,), (2,), (4,), (5,), (6,)]


@pytest.mark.parametrize(
    "operator", [jaccard.near_duplicate_groups, jaccard.link_counts]
)
def test_handles_empty_input(spark, operator):
    assert operator(table(spark, [])).isEmpty()


def test_sample_matches_brute_force(spark, sample_dir):
    docs = DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect()
    assert rows(queries.jaccard_groups(spark, sample_dir)) == sorted(
        brute_force(docs, 3, 90)
    )
