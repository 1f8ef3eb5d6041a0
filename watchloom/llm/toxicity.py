"""A toxicity classifier that runs on restored text (``deobfuscation``), so that obfuscated insults are still detected.

Its **terms** are words and word prefixes. Those that are significantly more common in toxic examples form a lexicon.
A logistic regression then uses the density of each term in a text as a feature. Term weights are non-negative, so
benign words cannot offset an insult. Texts are never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.llm import arrays
from watchloom.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    restore_texts,
)
from watchloom.llm.descent import minimize, sigmoid
from watchloom.llm.frames import (
    BroadcastModel,
    annotate,
    bounded_sample,
    iter_chunks,
    intermediate_steps,
)
from watchloom.llm.texts import Texts
from watchloom.storage.scratch import materialize_with_metrics

THRESHOLD = 0.7
MAX_EXAMPLES = 30_000
MAX_TERMS = 2_000

_PREFIX_BYTES = (5, 7)
# Minimum lift (toxic rate over clean rate) and log-likelihood ratio for a term to enter the lexicon.
_MIN_LIFT, _MIN_EVIDENCE = 4, 4
# Added to each text's word count when computing densities, so that one word cannot dominate a very short text.
_SMOOTHING_WORDS = 50
_PENALTY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, the hashes of the lexicon's terms, and their weights followed by the bias."""

    characters: CharacterModel
    lexicon: pa.Array
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit the character model on every ``text`` in ``docs``, and the classifier on the labelled documents.

    Labels that contain a null or have no matching document are ignored. A ``doc_id`` with several labels is toxic if
    any of them is. Without toxic examples, no text scores above 0.5.

    Args:
        labels: ``doc_id`` and ``toxic``, 0 or 1.
        max_examples: maximum number of labelled documents to sample. Their ids are broadcast, and their lexicon terms
            are collected to the driver.
        max_terms: maximum lexicon size.
    """
    character_model = fit_character_model(docs)
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    with intermediate_steps(docs.sparkSession):
        matched_labels = docs.select("doc_id").join(doc_labels, "doc_id")
        sampled_labels = F.broadcast(
            bounded_sample(matched_labels, ["doc_id"], max_examples).distinct()
        )
        restored = restore_texts(
            docs.select("doc_id", "text").join(sampled_labels, "doc_id"),
            character_model,
            ["doc_id", "toxic"],
        )
        examples, metrics = materialize_with_metrics(
            restored, toxic=F.count_if("toxic"), size=F.count("*")
        )
        lexicon = _build_lexicon(
            examples, (metrics["toxic"] + 1) / (metrics["size"] + 2), max_terms
        )

        def extract_features(column: pa.Array) -> tuple:
            offsets, terms, densities = _term_densities(Texts.of(column), lexicon)
            return arrays.to_list_array(offsets, terms), arrays.to_list_array(
                offsets, densities
            )

        schema = "terms array<int>, densities array<double>"
        features = annotate(
            examples, ["restored"], extract_features, schema, ["doc_id", "toxic"]
        )
        table = (
            features.orderBy("doc_id", "terms", "densities")
            .limit(max_examples)
            .toArrow()
        )
    return ToxicityModel(character_model, lexicon, _fit_weights(table, len(lexicon)))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    keep: Sequence[str] = ("doc_id",),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Deobfuscate and score the full, untruncated ``text`` of every row in ``docs``, including duplicates.

    A null or empty text gets the minimum score, the same as a text with no lexicon terms. Other columns are
    ignored, and an output column replaces a kept column of the same name.

    Returns:
        The ``keep`` columns, a ``score`` from 0 to 1, and ``predicted``: 1 at or above the threshold, else 0.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, model)

    def score_batch(column: pa.Array) -> tuple:
        fitted = broadcast_model.value
        offsets, terms, densities = _term_densities(
            fitted.characters.restore(Texts.of(column)), fitted.lexicon
        )
        scores = sigmoid(
            arrays.row_sums(fitted.weights[terms] * densities, offsets)
            + fitted.weights[-1]
        )
        return scores, scores >= threshold

    return annotate(docs, ["text"], score_batch, "score double, predicted int", keep)


def _extract_terms(restored: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and row index of every term, and the word count of each text."""
    words = restored.words(
        restored.between("a", "z")
        | restored.between("0", "9")
        | (restored.data >= 0x80)
    )
    word_rows = arrays.row_indices(words.counts)
    hashes, rows = [words.hashes()], [word_rows]
    for length in _PREFIX_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts >= length)
        # Add one to distinguish a prefix from a whole word with the same letters.
        hashes.append(words.hashes(length)[long_words] + 1)
        rows.append(word_rows[long_words])
    return np.concatenate(hashes).view(np.int64), np.concatenate(rows), words.counts


def _build_lexicon(examples: DataFrame, toxic_prior: float, max_terms: int) -> pa.Array:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            hashes, rows, _ = _extract_terms(Texts.of(chunk["restored"]))
            encoded = pa.array(hashes).dictionary_encode()
            terms, rows = arrays.distinct_pairs(encoded.indices.to_numpy(), rows)
            toxic_counts = np.bincount(
                terms, chunk["toxic"].to_numpy(zero_copy_only=False)[rows]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "toxic": toxic_counts,
                    "texts": np.bincount(terms),
                }
            )

    partial_counts = examples.select("restored", "toxic").mapInArrow(
        count_terms, "term bigint, toxic bigint, texts bigint"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    toxic_rate = (F.col("toxic") + toxic_prior / 2) / (F.col("texts") + 0.5)
    toxic_ratio = toxic_rate / toxic_prior
    clean_ratio = (1 - toxic_rate) / (1 - toxic_prior)
    log_likelihood_ratio = F.col("toxic") * F.log(toxic_ratio) + (
        F.col("texts") - F.col("toxic")
    ) * F.log(clean_ratio)
    significant_terms = totals.filter(
        (toxic_ratio >= _MIN_LIFT * clean_ratio)
        & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    return (
        significant_terms.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .combine_chunks()
    )


def _term_densities(
    restored: Texts, lexicon: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-text offsets, each text's lexicon terms, and their smoothed occurrences per hundred words."""
    hashes, rows, n_words = _extract_terms(restored)
    terms = pc.index_in(hashes, lexicon).fill_null(-1).to_numpy()
    pairs, counts = np.unique(
        rows[terms >= 0] << 32 | terms[terms >= 0], return_counts=True
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(restored) + 1))
    return (
        offsets,
        pairs & 0xFFFFFFFF,
        100 * counts / (n_words[pairs >> 32] + _SMOOTHING_WORDS),
    )


def _fit_weights(examples: pa.Table, n_terms: int) -> np.ndarray:
    (terms, counts), (densities, _) = arrays.flatten_lists(
        examples["terms"]
    ), arrays.flatten_lists(examples["densities"])
    terms, densities, offsets = (
        terms.to_numpy().astype(np.intp),
        densities.to_numpy(),
        arrays.lengths_to_offsets(counts),
    )
    labels = examples["toxic"].to_numpy()

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(arrays.row_sums(weights[terms] * densities, offsets) + weights[-1])
            - labels
        )
        term_gradients = np.bincount(
            terms, np.repeat(errors, counts) * densities, n_terms
        )
        return np.append(term_gradients, errors.sum()) + _PENALTY * weights

    return minimize(
        compute_gradient,
        n_terms + 1,
        steps=600,
        rate=0.3,
        floor=np.append(np.zeros(n_terms), -np.inf),
    )
