"""Masks PII and the terms that could re-identify it (C-sanitization; Sánchez and Batet, 2016).

The protected **entities** are the email addresses, IP addresses, card numbers and phone numbers in the corpus. A rare
entity has high information content, ``IC = -log p(entity)``. The amount disclosed by a co-occurring word is their
pointwise mutual information, ``PMI = log p(entity, word) / (p(entity) p(word))``. A word that discloses nearly all of
the IC, such as a name seen only with one address, would defeat the masking. It is generalized to a prefix, or removed
if the prefix still discloses too much.

Low counts are smoothed rather than dropped: ``p(entity | word)`` is estimated as if the word also occurred in a
fractional pseudo-document that contains the entity at its base rate.

Only built-in Spark functions are used. Counts cover all documents and are partially aggregated before each shuffle.
Only documents that contain an entity are materialized and joined.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.llm.frames import carried, run_checkpointed, unpack_carried_columns
from watchloom.llm.span_columns import (
    all_matches,
    bind,
    locate_matches,
    replace_spans,
    filter_uncovered_spans,
)
from watchloom.operators.joins import lookup
from watchloom.storage.scratch import materialize, materialize_with_metrics

DISCLOSURE_THRESHOLD = 0.9
SMOOTHING = 0.25
REVEALING_TERM_KIND = "term"

_GENERALIZED_PREFIX_LENGTH = 3
_MAX_TERM_LISTS = 1024
_WORD = r"[\p{L}\p{M}\p{N}]++"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"


@dataclass(frozen=True)
class EntityKind:
    """A kind of PII entity, defined by a Java regex and a validator that each match must pass."""

    name: str
    pattern: str
    accepts: Callable[[Column], Column]

    def occurs_in(self, text: Column) -> Column:
        """Return whether the text contains a valid entity of this kind."""
        return F.exists(all_matches(text, self.pattern), self.accepts)


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_number(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.reverse(digits), luhn_term),
            F.lit(0),
            lambda acc, term: acc + term,
        )
        return F.size(digits).between(13, 19) & (checksum % 10 == 0)

    return bind(all_matches(match, "[0-9]"), is_valid_number)


def _is_phone(match: Column) -> Column:
    return F.size(all_matches(match, "[0-9]")).between(9, 15)


# Lookbehinds and possessive quantifiers don't affect matches; they avoid quadratic time and deep recursion on long runs.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
    ),
    EntityKind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    EntityKind("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    EntityKind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)
# Every entity contains one of these characters, and checking for them is cheaper than running the full patterns.
_PREFILTER_PATTERN = "[0-9@]"


def sanitize(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    disclosure: float = DISCLOSURE_THRESHOLD,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Detect and mask PII entities, and the words that reveal them, across the full ``text`` of each document.

    Matches are leftmost and non-overlapping within a kind. Matches that fail validation are dropped and not retried.
    Documents without an entity are never modified; null or empty text has no spans and is returned unchanged. Each
    input row produces one output row, and duplicate rows count as separate documents. Other columns are ignored, and
    a ``keep`` column with the same name as an output column is overwritten.

    Args:
        disclosure: a word reveals an entity if it discloses at least this fraction of its information content.
        smoothing: the pseudo-count added to each word's document frequency; 0 gives the unsmoothed PMI.

    Returns:
        The ``keep`` columns, ``spans`` and ``sanitized_text``. Each span has a ``kind``, ``start`` and ``end`` offsets
        in code points, and a ``replacement``. Spans are ordered by kind (``ENTITY_KINDS``, then ``term``), then by
        start. A word contained in an entity does not get a separate span.
    """
    text = F.col("text")
    corpus = docs.select(F.make_valid_utf8("text").alias("text"), carried(keep))
    has_entity = F.when(
        text.rlike(_PREFILTER_PATTERN),
        reduce(or_, (kind.occurs_in(text) for kind in ENTITY_KINDS)),
    ).otherwise(False)
    mentions = F.concat(*(_find_mentions(text, kind) for kind in ENTITY_KINDS))
    pii_docs = corpus.filter(has_entity).withColumns(
        {"row": F.monotonically_increasing_id(), "mentions": mentions}
    )
    pii_docs = materialize(pii_docs)
    revealing_terms = run_checkpointed(
        docs.sparkSession,
        lambda: _find_revealing_terms(corpus, pii_docs, disclosure, smoothing),
    )

    entity_spans = F.col("mentions.span")
    terms = F.col("terms")
    term_spans = F.when(
        terms.isNotNull(),
        filter_uncovered_spans(_find_term_spans(text, terms), entity_spans),
    ).otherwise(F.array())
    spans = F.concat(entity_spans, term_spans)
    annotated = pii_docs.join(revealing_terms.hint("merge"), "row", "left").withColumn(
        "spans", spans
    )
    masked = annotated.select(
        "carried", "spans", replace_spans(text, F.col("spans")).alias("sanitized_text")
    )
    return unpack_carried_columns(
        masked.union(
            corpus.filter(~has_entity).select(
                "carried", F.array().cast(_SPANS_TYPE), text
            )
        )
    )


def _make_span(kind: str, match: Column, replacement: Column) -> Column:
    offsets = (match[name].alias(name) for name in ("start", "end"))
    return F.struct(
        F.lit(kind).alias("kind"), *offsets, replacement.alias("replacement")
    )


def _generalize(word: Column) -> Column:
    return F.concat(F.substring(word, 1, _GENERALIZED_PREFIX_LENGTH), F.lit("*"))


def _extract_terms(text: Column) -> Column:
    """Return the distinct lowercase words of a text and their generalized prefixes."""
    words = F.array_distinct(all_matches(F.lower(text), _WORD))
    return bind(
        words,
        lambda tokens: F.concat(
            tokens, F.array_distinct(F.transform(tokens, _generalize))
        ),
    )


def _find_mentions(text: Column, kind: EntityKind) -> Column:
    """Return a (``span``, ``entity``) struct for each valid match of ``kind`` in the text."""

    def make_mention(match: Column) -> Column:
        return F.struct(
            _make_span(kind.name, match, F.lit(f"[{kind.name.upper()}]")).alias("span"),
            F.concat(F.lit(kind.name), F.lower(match["value"])).alias("entity"),
        )

    valid_matches = F.filter(
        locate_matches(text, kind.pattern), lambda match: kind.accepts(match["value"])
    )
    return F.transform(valid_matches, make_mention)


def _count_entity_documents(pii_docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``entities`` of each ``row`` with their document frequencies, and the maximum frequency."""
    doc_entities = pii_docs.select(
        "row", F.explode(F.array_distinct("mentions.entity")).alias("value")
    )
    # Entities found only in the same one or two documents score identically, so they share a key and are scored once.
    entity_key = F.when(
        F.count("*") <= 2, F.concat_ws(" ", F.min("row"), F.max("row"))
    ).otherwise(F.col("value"))
    counts = doc_entities.groupBy("value").agg(
        entity_key.alias("entity"), F.count("*").alias("with_entity")
    )
    counts, metrics = materialize_with_metrics(
        counts, most=F.coalesce(F.max("with_entity"), F.lit(1))
    )
    by_row = lookup(doc_entities, counts, "value", "inner").groupBy("row")
    return (
        by_row.agg(F.collect_set(F.struct("entity", "with_entity")).alias("entities")),
        metrics["most"],
    )


def _find_revealing_terms(
    corpus: DataFrame, pii_docs: DataFrame, disclosure: float, smoothing: float
) -> DataFrame:
    """For each ``row`` of ``pii_docs``, return the ``terms`` anywhere in its text that reveal one of its entities."""
    n_docs = max(corpus.count(), 1)
    term_count = F.col("with_term")
    term = F.explode(_extract_terms(F.col("text"))).alias("term")

    def is_revealing(joint_count: Column, entity_count: Column) -> Column:
        p_entity = entity_count / n_docs
        p_entity_given_term = (joint_count + smoothing * p_entity) / (
            term_count + smoothing
        )
        # Equivalent to PMI > 0 and PMI >= disclosure * IC, without computing logarithms.
        return (joint_count / term_count > p_entity) & (
            p_entity_given_term >= F.pow(p_entity, 1 - disclosure)
        )

    def could_reveal(entity: Column) -> Column:
        return is_revealing(
            F.least(term_count, entity["with_entity"]), entity["with_entity"]
        )

    # Both pruning steps are lossless: they drop a term only if it misses the threshold even at maximum co-occurrence.
    entities, max_entity_count = _count_entity_documents(pii_docs)
    doc_frequencies = (
        corpus.select(term).groupBy("term").agg(F.count("*").alias("with_term"))
    )
    rare_terms = materialize(
        doc_frequencies.filter(
            is_revealing(F.lit(max_entity_count), F.lit(max_entity_count))
        )
    )
    doc_terms = lookup(
        materialize(pii_docs.select("row", term)), rare_terms, "term", "inner"
    ).join(entities.hint("merge"), "row")
    candidates = materialize(
        doc_terms.select(
            "row", "term", "with_term", F.inline(F.filter("entities", could_reveal))
        )
    )

    pairs = candidates.groupBy("entity", "term", "with_entity", "with_term").agg(
        F.count("*").alias("together")
    )
    revealing_pairs = materialize(
        pairs.filter(is_revealing(F.col("together"), F.col("with_entity"))).select(
            "entity", "term"
        )
    )
    revealing_terms = lookup(
        candidates, revealing_pairs, ["entity", "term"], "left_semi"
    )
    return revealing_terms.groupBy("row").agg(F.collect_set("term").alias("terms"))


def _find_term_spans(text: Column, terms: Column) -> Column:
    """Return the spans of all words that match a revealing term. ``terms`` must not be empty."""
    # Array and map lookups in Spark are linear scans, so hash the terms into small buckets first.
    n_buckets = F.least(F.size(terms), F.lit(_MAX_TERM_LISTS))

    def bucket_index(term: Column) -> Column:
        return F.pmod(F.hash(term), n_buckets)

    def find_spans(buckets: Column) -> Column:
        def is_revealing(term: Column) -> Column:
            return F.array_contains(buckets[bucket_index(term)], term)

        def to_span(word: Column) -> Column:
            prefix = _generalize(word["value"])
            return _make_span(
                REVEALING_TERM_KIND,
                word,
                F.when(is_revealing(F.lower(prefix)), "").otherwise(prefix),
            )

        return F.transform(
            F.filter(
                locate_matches(text, _WORD),
                lambda word: is_revealing(F.lower(word["value"])),
            ),
            to_span,
        )

    term_buckets = F.transform(
        F.sequence(F.lit(0), n_buckets - 1),
        lambda i: F.filter(terms, lambda term: bucket_index(term) == i),
    )
    return bind(term_buckets, find_spans)
