"""Test Viterbi decoding against exhaustive search, and the classifier on obfuscated and held-out text.

The insults and their obfuscated forms are synthetic test data.
"""

import random
from itertools import product

import numpy as np
import pytest

from tests.compare import get_physical_plan, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, with_doc_ids, random_text, table
from watchloom.llm import deobfuscation, queries, toxicity
from watchloom.llm.inputs import LABELS

INSULTS = ("idiot", "loser", "stupid", "dämlich")
OBFUSCATIONS = {
    "1d10t": "idiot",
    "I D I O T!": "idiot!",
    "i.d.!.o.t": "idiot",
    "1053r": "loser",
    "loooooser": "loser",
    "$tuuup1d": "stupid",
    "s-t-u-p-i-d": "stupid",
    "D Ä M L 1 C H": "dämlich",
}
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    texts = [
        f"{random_text(rng, 30)} {rng.choice(['good', 'book'] if doc_id % 4 else INSULTS)}"
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = table(spark, with_doc_ids([*texts, *EDGE_CASE_TEXTS, "what! not!"]))
    return toxicity.fit_toxicity(
        docs_df, table(spark, labels, LABELS_SCHEMA), max_examples=300
    )


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(14)
    tokens = [
        "".join(rng.choices("ido1t0.!", k=rng.randint(1, 7))) + " " for _ in range(150)
    ]
    offsets = np.cumsum([0, *map(len, tokens)])
    candidates, costs = deobfuscation.build_lattice(
        np.array([*map(ord, "".join(tokens))], np.uint32), offsets
    )
    decoded = model.characters.cheapest_paths(
        candidates, costs, offsets[:-1], np.diff(offsets)
    )

    def compute_path_cost(positions, path):
        emitted = [
            32,
            32,
            *(
                int(code_point)
                for code_point in candidates[path, positions]
                if code_point < 128
            ),
        ]
        trigrams = [
            a << 14 | b << 7 | c
            for a, b, c in zip(emitted, emitted[1:], emitted[2:], strict=False)
        ]
        return costs[path, positions].sum() + model.characters.costs[trigrams].sum()

    for positions in map(np.arange, offsets, offsets[1:]):
        paths = product(*(np.flatnonzero(costs[:, pos] >= 0) for pos in positions))
        decoded_path = (
            (candidates[:, positions] == decoded[positions])
            & (costs[:, positions] >= 0)
        ).argmax(axis=0)
        assert compute_path_cost(positions, decoded_path) == min(
            compute_path_cost(positions, list(path)) for path in paths
        )


def test_restores_obfuscated_words_and_preserves_plain_words(spark, model):
    expected = OBFUSCATIONS | {
        "A good book,\n2024: 1 2 3": "a good book, 2024: 1 2 3",
        "": "",
        None: "",
    }
    restored_df = deobfuscation.restore_texts(
        table(spark, with_doc_ids(expected)), model.characters, ["text"]
    )
    assert {
        text: restored.rstrip() for text, restored in restored_df.collect()
    } == expected


def test_obfuscated_insults_are_classified_as_toxic(spark, model):
    filler = random_text(random.Random(15), 30)
    docs_df = table(
        spark, with_doc_ids(f"{filler} {word}" for word in ["good", *OBFUSCATIONS])
    )
    assert rows(
        toxicity.score_toxicity(docs_df, model), "doc_id", "predicted"
    ) == with_doc_ids([0] + [1] * len(OBFUSCATIONS))


def test_scores_edge_cases_without_shuffle(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "1a!" * 200_000,
        "a " * 100_000,
        "book " * 500_000 + "idiot " * 20_000,
    ]
    docs_df = table(spark, [(None, text) for text in texts])
    scored_df = toxicity.score_toxicity(docs_df, model, keep=docs_df.columns)
    actual = rows(scored_df, "text", "score", "predicted")
    assert len(actual) == len(texts)
    assert [text for text, _, predicted in actual if predicted] == texts[-1:]
    assert len({score for text, score, _ in actual if text in EDGE_CASE_TEXTS}) == 1
    assert "Exchange" not in get_physical_plan(scored_df)


def test_handles_empty_inputs(spark):
    untrained_model = toxicity.fit_toxicity(
        table(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    docs_df = table(spark, [(1, "idiot"), (2, None)])
    assert rows(toxicity.score_toxicity(docs_df, untrained_model)) == [
        (1, 0.5, 0),
        (2, 0.5, 0),
    ]
    assert toxicity.score_toxicity(table(spark, []), untrained_model).isEmpty()


def test_held_out_recall_and_precision_exceed_thresholds(spark, large_sample_dir):
    scored_df = queries.toxicity_scores(spark, large_sample_dir).join(
        LABELS.read(spark, large_sample_dir), "doc_id"
    )
    held_out = rows(scored_df.filter("held_out"), "toxic", "predicted")
    assert np.mean([predicted for toxic, predicted in held_out if toxic]) > 0.9
    assert np.mean([toxic for toxic, predicted in held_out if predicted]) > 0.97
