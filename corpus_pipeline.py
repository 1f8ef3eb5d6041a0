"""Convert raw documents to training tokens: filter toxicity, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All but
the last stage return the ``documents`` schema. Extra columns in ``docs`` are ignored, so they cannot cause name
conflicts. Empty input produces empty output. Texts are never truncated, and nulls in any column pass through.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchloom.llm import bpe, decontamination, folds, jaccard, pii, toxicity
from watchloom.llm.frames import run_checkpointed
from watchloom.llm.inputs import BENCHMARK, DOCUMENTS

_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
_NON_TEXT_COLUMNS = ("doc_id", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold. Duplicate rows are all kept or all dropped."""
    model = toxicity.fit_toxicity(docs, folds.read_training_labels(spark, sf_dir))
    return (
        toxicity.score_toxicity(docs, model, keep=_COLUMNS)
        .filter("predicted = 0")
        .select(*_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID per connected component (Jaccard similarity >= 80% on five-word shingles)."""
    return jaccard.drop_near_duplicates(
        docs, keep=_COLUMNS, shingle_words=5, percent=80
    )


def drop_test_material(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from those below the contamination threshold."""
    contamination_df = decontamination.find_contamination(
        docs, BENCHMARK.read(spark, sf_dir), keep=_NON_TEXT_COLUMNS
    )
    return _with_edited_text(contamination_df.filter("NOT contaminated"), "clean_text")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that could disclose it, keeping every row."""
    return _with_edited_text(
        pii.sanitize(docs, keep=_NON_TEXT_COLUMNS), "sanitized_text"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning ``doc_id``, ``lang``, ``source``, ``n_tokens`` and packed ``token_ids``."""
    return bpe.encode(docs, bpe.Vocabulary(), keep=("doc_id", "lang", "source"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_test_material),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output as Parquet in the shared checkpoint directory."""

    def apply_stages() -> DataFrame:
        *cleaning_stages, final_stage = (stage for _, stage in STAGES)
        docs = DOCUMENTS.read(spark, sf_dir)
        for stage in cleaning_stages:
            docs = run_checkpointed(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return run_checkpointed(spark, apply_stages)


def _with_edited_text(df: DataFrame, edited_col: str) -> DataFrame:
    """Replace ``text`` with ``edited_col`` and recompute ``n_chars`` for rows with non-empty ``spans``."""
    n_chars = F.when(F.size("spans") > 0, F.length(edited_col)).otherwise(
        F.col("n_chars")
    )
    return df.withColumns({"text": F.col(edited_col), "n_chars": n_chars}).select(
        *_COLUMNS
    )
