"""Test the pipeline on a small synthetic corpus with one case per stage. Insults and addresses are fictitious."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import rows
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, random_text
from watchloom.llm import bpe
from watchloom.llm.inputs import BENCHMARK, DOCUMENTS, LABELS
from watchloom.storage.scratch import materialize

RNG = random.Random(16)
PASSAGE = random_text(RNG, 20)
ORIGINAL = random_text(RNG, 200)
LONG = random_text(RNG, 60_000)
CLEAN = {doc_id: f"write to {random_text(RNG, 40)}" for doc_id in range(150)}
TOXIC = {doc_id: f"{random_text(RNG, 30)} idiot" for doc_id in range(150, 200)}
SPECIAL_CASE_DOCS = {
    200: f"{random_text(RNG, 30)} 1d10t",
    201: ORIGINAL,
    202: f"{ORIGINAL} more",
    203: f"{PASSAGE} {random_text(RNG, 20)}",
    204: f"{LONG} {PASSAGE}",
    205: "write to me@example.com",
    206: "",
    207: None,
}
EXPECTED_DOCS = CLEAN | {
    201: ORIGINAL,
    204: f"{LONG} ",
    205: "write to [EMAIL]",
    206: "",
    207: None,
    None: "no id",
}


def write_corpus(spark, corpus_dir, texts):
    documents = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in CLEAN | TOXIC]
    for source, records in (
        (DOCUMENTS, documents),
        (LABELS, labels),
        (BENCHMARK, [(1, PASSAGE)]),
    ):
        spark.createDataFrame(records, source.schema).coalesce(2).write.parquet(
            source.path(str(corpus_dir))
        )
    return str(corpus_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [
            *(CLEAN | TOXIC | SPECIAL_CASE_DOCS).items(),
            (201, ORIGINAL),
            (None, "no id"),
        ],
    )
    docs, dropped_ids = DOCUMENTS.read(spark, corpus_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs.select(
            "*", *(F.lit(0).alias(column) for column in CONFLICTING_COLUMN_NAMES)
        )
        output_df = materialize(stage(spark, input_df, corpus_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name], docs = {
            row[0] for row in set(rows(docs, "doc_id")) - set(rows(output_df, "doc_id"))
        }, output_df
    assert dropped_ids == {
        "toxicity": {*TOXIC, 200},
        "near_duplicates": {202},
        "decontamination": {203},
        "pii": set(),
    }
    assert docs.count() == len(EXPECTED_DOCS)
    assert dict(rows(docs, "doc_id", "text")) == EXPECTED_DOCS
    assert docs.filter("n_chars != length(text)").isEmpty()

    decoded = dict(
        rows(
            bpe.decode(
                corpus_pipeline.tokenize(spark, docs, corpus_dir), bpe.Vocabulary()
            )
        )
    )
    assert decoded.keys() == EXPECTED_DOCS.keys()
    assert (decoded[205], decoded[207]) == (
        "write</w> to</w> [</w> email</w> ]</w>",
        "",
    )


def test_masks_disclosing_term_after_deduplication(spark, tmp_path):
    pii_text = "write to Zuvek zv@example.com"
    corpus_dir = write_corpus(
        spark, tmp_path, [*CLEAN.items(), (300, pii_text), (301, pii_text)]
    )
    deduplicated_df = materialize(
        corpus_pipeline.drop_near_duplicates(
            spark, DOCUMENTS.read(spark, corpus_dir), corpus_dir
        )
    )
    masked_df = corpus_pipeline.mask_personal_data(spark, deduplicated_df, corpus_dir)
    assert dict(rows(masked_df, "doc_id", "text")) == CLEAN | {300: "write to  [EMAIL]"}


@pytest.mark.parametrize("texts", [[], [(1, None)]], ids=["no rows", "no text"])
def test_run_handles_empty_input_and_null_text(spark, tmp_path, texts):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    assert rows(result_df, "doc_id", "n_tokens") == [(doc_id, 0) for doc_id, _ in texts]
