"""Predefined queries that run the operators on the full tables in a data directory, reporting long values as hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchloom.llm import (
    bpe,
    decontamination,
    folds,
    jaccard,
    language,
    pii,
    quality,
    repeats,
    top_k,
    toxicity,
    warc,
)
from watchloom.llm.inputs import BENCHMARK, DOCUMENTS, EMBEDDINGS, PAGES
from watchloom.storage.scratch import materialize, scratch_path


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and report the matching benchmark items."""
    overlaps = decontamination.find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the positive examples and the unlabelled corpus."""
    features_df = materialize(quality.extract_features(DOCUMENTS.read(spark, data_dir)))
    positive_labels = folds.read_training_labels(spark, data_dir).filter("quality = 1")
    model = quality.fit_quality(
        features_df.join(positive_labels.hint("merge"), "doc_id", "left_semi"),
        features_df,
    )
    scored = quality.score_quality(features_df, model)
    return scored.select(
        "doc_id", folds.label_is_held_out().alias("held_out"), "score", "predicted"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, with revisit records for duplicate payloads, and read them back."""
    archives = warc.write_archives(
        PAGES.read(spark, data_dir), scratch_path(spark, "archives")
    )
    return warc.read_archives(archives).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
        "fault",
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 integer inner products between every 50th vector and all other vectors."""
    vectors = EMBEDDINGS.read(spark, data_dir).select(
        "vec_id", top_k.quantize("embedding", 256).alias("vector")
    )
    return top_k.top_k_inner_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model fitted on the 75% training split."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn(
        "held_out", folds.language_is_held_out()
    )
    model = language.fit_languages(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model, keep=["doc_id", "held_out"])


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 90% Jaccard similarity of three-word shingles."""
    return jaccard.near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), shingle_words=3, percent=90
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that are duplicated in the corpus, and summarize the result for each document."""
    return repeats.remove_repeats(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after restoring obfuscated words."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn(
        "held_out", folds.label_is_held_out()
    )
    model = toxicity.fit_toxicity(docs, folds.read_training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model, keep=["doc_id", "held_out"])


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spans of PII and revealing terms in each document, formatted as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: pii.EntityKind) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind.name))
            .cast("bigint")
            .alias(f"n_{kind.name}")
        )

    return pii.sanitize(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, pii.ENTITY_KINDS),
        F.sha2(
            format_spans(
                F.filter("spans", lambda span: span["kind"] != pii.REVEALING_TERM_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the default vocabulary, and decode it again."""
    encoded = bpe.encode(
        DOCUMENTS.read(spark, data_dir), bpe.Vocabulary(), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
