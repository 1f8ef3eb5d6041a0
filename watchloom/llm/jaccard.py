"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (PPJoin+; Xiao, Wang, Lin and Yu, 2008).

Identical texts are deduplicated first. Texts are then joined on their rarest shingles in tiles of bounded size, and
candidates are pruned by the length, positional and signature filters. Each remaining pair goes through the suffix
filter and is verified only once.

Near duplicates of a single text would still produce a quadratic number of pairs. When only the groups are needed, each
is first compared with one or two hub texts. The join then skips only the pairs that are already connected.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.llm import shingles
from watchloom.llm.frames import (
    annotate,
    carried,
    run_checkpointed,
    unpack_carried_columns,
)
from watchloom.operators.graphs import connected_components
from watchloom.operators.joins import lookup
from watchloom.storage.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 80

# A token is hot if it appears in the prefixes of more than this many texts.
_HOT_TOKEN_THRESHOLD = 64
# Keep resampling hubs while each round increases the link count by more than this fraction.
_MIN_GAIN = 0.1
_TILE_TEXTS = 256
_SUFFIX_FILTER_DEPTH = 2
_PAIR_COLUMNS = ["source", "target"]
# Columns that the candidate filters need from each (text, token) posting.
_PROFILE_COLUMNS = ["text_id", "group", "size", "own", "rest", "signature"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Group documents into connected components of near-duplicate links.

    The full ``text`` is split on ASCII whitespace, with A-Z lowercased. Its shingle set contains the distinct n-grams
    of ``shingle_words`` words; a shorter text forms a single shingle. Two documents are linked if their Jaccard
    similarity is greater than or equal to ``percent`` percent. Shingles are compared by hash.

    A text that is null or has no words has an empty set and no links. Each input row produces one output row, and
    duplicate rows are linked like any other copies. A row with a null ``doc_id`` can be linked, but is skipped when
    choosing the group ID. Other columns are ignored.

    Returns:
        ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the group.
    """
    return _groups(docs, shingle_words, percent).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    keep: Sequence[str],
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return the ``keep`` columns of the single row with the smallest ID in each of the ``near_duplicate_groups``.

    Documents with no words are retained, but still deduplicated on ``doc_id`` and ``text``.
    """
    dedup_key = F.struct("doc_id", "digest").alias("identity")
    canonical_keys = (
        _groups(docs, shingle_words, percent).filter("is_first").select(dedup_key)
    )
    keyed = docs.select(
        "doc_id", shingles.digest("text").alias("digest"), carried(keep)
    ).select(dedup_key, "carried")
    deduplicated = keyed.join(
        canonical_keys.hint("merge"), "identity", "left_semi"
    ).dropDuplicates(["identity"])
    return unpack_carried_columns(deduplicated.drop("identity"))


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return all linked pairs of distinct texts, as defined in ``near_duplicate_groups``.

    Each text is identified by its smallest ``doc_id``.

    Returns:
        ``doc_id``, the larger ``other_id``, and the ``intersection`` and ``union`` sizes of their shingle sets.
    """

    def compute_pairs() -> DataFrame:
        join = _run_all_pairs_join(docs, shingle_words, percent)
        representative_ids = materialize(
            join.members().groupBy("text_id").agg(F.min("doc_id"))
        )
        links = join.links
        for side in _PAIR_COLUMNS:
            links = lookup(
                links, representative_ids.toDF(side, f"{side}_id"), side, "inner"
            )
        ids = F.array_sort(F.array("source_id", "target_id"))
        return links.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "intersection", "union"
        )

    return run_checkpointed(docs.sparkSession, compute_pairs)


def link_counts(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Count the other rows linked to each row, as defined in ``near_duplicate_groups``.

    Exact duplicates are counted without generating pairs. All links between distinct texts are verified, as in
    ``similar_pairs``.

    Returns:
        ``doc_id``; ``representative_id``, the ID of its text in ``similar_pairs``, or its own ID if it has no words;
        and ``n_links``.
    """

    def compute_counts() -> DataFrame:
        join = _run_all_pairs_join(docs, shingle_words, percent)
        members = materialize(join.members())
        by_text = members.filter("size > 0").groupBy("text_id")
        texts = materialize(
            by_text.agg(
                F.min("doc_id").alias("representative_id"), F.count("*").alias("copies")
            )
        )
        # Add reverse edges and self-loops, then sum each text's neighboring rows and subtract one for the row itself.
        edges = join.links.select(*_PAIR_COLUMNS).union(
            join.links.select(*reversed(_PAIR_COLUMNS))
        )
        edges = edges.union(texts.select("text_id", "text_id")).toDF(
            "asking", "text_id"
        )
        neighbors = lookup(edges, texts, "text_id", "inner").groupBy(
            F.col("asking").alias("text_id")
        )
        counts = materialize(
            neighbors.agg((F.sum("copies") - 1).alias("n_links")).join(texts, "text_id")
        )
        return lookup(members, counts, "text_id").select(
            "doc_id",
            F.coalesce("representative_id", "doc_id").alias("representative_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )

    return run_checkpointed(docs.sparkSession, compute_counts)


def _run_all_pairs_join(docs: DataFrame, shingle_words: int, percent: int) -> "_Join":
    join = _Join(docs, shingle_words, percent)
    join.verify(join.remaining_pairs(join.crowded_tokens(0)))
    return join


def _groups(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    def compute_groups() -> DataFrame:
        join = _Join(docs, shingle_words, percent)
        if join.verify(join.remaining_pairs(join.connect_crowds())):
            join.regroup()

        members = materialize(join.grouped(join.members()))
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_id")
        representatives = materialize(
            members.groupBy("group").agg(F.min(sort_key).alias("first"))
        )
        is_empty = F.coalesce("size", F.lit(0)) == 0
        return lookup(members, representatives, "group").select(
            "doc_id",
            "digest",
            F.coalesce("size", F.lit(0)).alias("n_shingles"),
            F.when(is_empty, F.col("doc_id"))
            .otherwise(F.col("first.doc_id"))
            .alias("component_id"),
            (is_empty | (sort_key == F.col("first"))).alias("is_first"),
        )

    return run_checkpointed(docs.sparkSession, compute_groups)


class _Join:
    """Similarity join state: the materialized shingle sets, the pairs verified so far, and the resulting groups."""

    def __init__(self, docs: DataFrame, shingle_words: int, percent: int) -> None:
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must lie between 1 and 100"
            )
        self._docs, self._percent = docs, percent
        self._sets = run_checkpointed(
            docs.sparkSession,
            lambda: shingles.build_ordered_sets(docs, shingle_words, percent),
        )
        self._linkable = self._sets.filter(F.size("prefix") > 0)
        self._postings = _build_shared_postings(self._linkable)
        self._verified: DataFrame | None = None
        self._groups: DataFrame | None = None

    @property
    def links(self) -> DataFrame:
        """The verified pairs that meet the similarity threshold."""
        return self._verified.filter("is_link")

    def members(self) -> DataFrame:
        """Return each document's ``doc_id`` and ``digest``, with the ``text_id`` and ``size`` of its text."""
        doc_digests = materialize(
            self._docs.select("doc_id", shingles.digest("text").alias("digest"))
        )
        return lookup(
            doc_digests, self._sets.select("digest", "text_id", "size"), "digest"
        )

    def grouped(self, df: DataFrame) -> DataFrame:
        """Add the current ``group`` of each ``text_id``."""
        if self._groups is None:
            return df.withColumn("group", F.col("text_id"))
        return lookup(df, self._groups, "text_id").withColumn(
            "group", F.coalesce("group", "text_id")
        )

    def regroup(self) -> None:
        """Recompute the groups as the connected components of the links found so far."""
        components = connected_components(self.links.select(*_PAIR_COLUMNS))
        self._groups = materialize(
            components.select("node", "component").toDF("text_id", "group")
        )

    def connect_crowds(self) -> DataFrame:
        """Link texts that have hot tokens to their hubs, and return the last ``crowded_tokens`` result."""
        n_links = 0
        for attempt in count():
            hot_tokens = self.crowded_tokens(attempt)
            gain_threshold = _MIN_GAIN * n_links
            if hot_tokens.isEmpty():
                break
            pairs = self.hub_pairs(hot_tokens)
            if (
                pairs.count() <= gain_threshold
                or (n_new_links := self.verify(pairs)) <= gain_threshold
            ):
                break
            n_links += n_new_links
            self.regroup()
        return hot_tokens

    def crowded_tokens(self, attempt: int) -> DataFrame:
        """Return each hot ``token``, its ``largest`` group, and two ``hubs``: one from that group, one from any group.

        The first attempt picks the texts with the fewest unshared shingles, which tend to be the most similar to their
        near duplicates. Later attempts pick hubs pseudorandomly.
        """
        sort_key = F.xxhash64("text_id", F.lit(attempt)) if attempt else F.col("own")
        hub = F.min(F.struct(sort_key.alias("turn"), *_PROFILE_COLUMNS))
        by_group = (
            self._crowd()
            .groupBy("token", "group")
            .agg(F.count("*").alias("members"), hub.alias("hub"))
        )
        primary_hub = F.min(F.struct(-F.col("members"), "hub"))["hub"]
        hubs = F.array(
            primary_hub, F.min_by("hub", F.xxhash64("group", F.lit(attempt)))
        )
        return materialize(
            by_group.groupBy("token").agg(
                primary_hub["group"].alias("largest"), hubs.alias("hubs")
            )
        )

    def hub_pairs(self, hot_tokens: DataFrame) -> DataFrame:
        """Generate up to two new text-hub candidate pairs for each text that has a hot token."""
        pairs = lookup(self._crowd(), hot_tokens, "token", "inner").select(
            "*", F.posexplode("hubs").alias("kind", "hub")
        )
        candidates = pairs.filter(
            (F.col("group") != F.col("hub.group")) & self._may_link(F.col("hub"))
        )
        return self._new_pairs(
            candidates.groupBy("text_id", "kind").agg(F.min("hub").alias("other"))
        )

    def remaining_pairs(self, hot_tokens: DataFrame) -> DataFrame:
        """Generate all new cross-group candidate pairs. Each includes a text outside the token's largest group."""
        postings = lookup(
            self.grouped(self._postings),
            hot_tokens.drop("hubs"),
            "token",
            skewed_like=self._postings,
        )
        in_largest = F.col("group").eqNullSafe(F.col("largest"))
        n_tiles = F.ceil(F.col("texts") / _TILE_TEXTS)
        all_tiles = F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile")
        replicated = postings.filter(~in_largest).select(
            "token", all_tiles, F.struct("previous", *_PROFILE_COLUMNS).alias("other")
        )
        pairs = postings.withColumn(
            "tile", F.pmod(F.xxhash64("text_id"), n_tiles)
        ).join(replicated, ["token", "tile"])
        is_canonical_order = in_largest | (F.col("group") < F.col("other.group"))
        # If both texts have the same previous token, they were already paired on that token.
        already_paired = F.coalesce(
            F.col("previous") == F.col("other.previous"), F.lit(False)
        )
        return self._new_pairs(
            pairs.filter(
                is_canonical_order & ~already_paired & self._may_link(F.col("other"))
            )
        )

    def verify(self, pairs: DataFrame) -> int:
        """Verify materialized candidate pairs, record the results, and return the number of links found."""
        with_tokens, percent = pairs, self._percent
        for side in _PAIR_COLUMNS:
            sets = self._linkable.select("text_id", "size", "tokens").toDF(
                side, f"{side}_size", f"{side}_tokens"
            )
            with_tokens = lookup(with_tokens, sets, side, "inner", skewed_like=pairs)
        inputs = [
            "source_tokens",
            "target_tokens",
            F.col("source_size") + F.col("target_size"),
        ]
        overlaps = annotate(
            with_tokens,
            inputs,
            lambda *chunk: _compute_overlaps(*chunk, percent),
            "intersection bigint, union bigint",
            _PAIR_COLUMNS,
        )
        verified = overlaps.withColumn(
            "is_link", 100 * F.col("intersection") >= percent * F.col("union")
        )
        verified, metrics = materialize_with_metrics(
            verified, links=F.count_if("is_link")
        )
        self._verified = (
            verified if self._verified is None else self._verified.union(verified)
        )
        return metrics["links"]

    def _crowd(self) -> DataFrame:
        return self.grouped(
            self._postings.filter(F.col("texts") > _HOT_TOKEN_THRESHOLD)
        )

    def _new_pairs(self, candidates: DataFrame) -> DataFrame:
        text_ids = F.col("text_id"), F.col("other.text_id")
        pairs = (
            candidates.select(F.least(*text_ids), F.greatest(*text_ids))
            .toDF(*_PAIR_COLUMNS)
            .distinct()
        )
        return materialize(
            pairs
            if self._verified is None
            else pairs.join(self._verified, _PAIR_COLUMNS, "left_anti")
        )

    def _may_link(self, other: Column) -> Column:
        """Combine the length, positional and signature filters. The positional bound assumes the first common token."""
        sizes = (F.col("size"), other["size"])
        percent = self._percent
        total_size = sizes[0] + sizes[1]
        xor_words = (
            F.col("signature")[i].bitwiseXOR(other["signature"][i])
            for i in range(shingles.SIGNATURE_WORDS)
        )
        min_distance = sum(map(F.bit_count, xor_words), F.col("own") + other["own"])
        return (
            (100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & ((100 + percent) * F.least("rest", other["rest"]) >= percent * total_size)
            & ((100 + percent) * min_distance <= (100 - percent) * total_size)
        )


def _build_shared_postings(sets: DataFrame) -> DataFrame:
    """Materialize an inverted index with one row per text and prefix ``token`` shared by multiple ``texts``.

    Each posting includes the ``previous`` token, the number of tokens from this one onward (``rest``), and the number
    of shingles unique to the text (``own``).
    """
    counts = (
        sets.select(F.explode("prefix").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("texts"))
    )
    entries = F.transform(
        "prefix",
        lambda token, pos: F.struct(
            token.alias("token"),
            F.get("prefix", pos - 1).alias("previous"),
            (F.col("shared") - pos).alias("rest"),
        ),
    )
    n_unshared = (F.col("size") - F.col("shared")).alias("own")
    postings = sets.select(
        "text_id", "size", n_unshared, "signature", F.inline(entries)
    )
    return materialize(lookup(postings, counts.filter("texts > 1"), "token", "inner"))


def _compute_overlaps(
    sources: pa.Array, targets: pa.Array, total_sizes: pa.Array, percent: int
) -> tuple:
    """Return the intersection and union sizes of each pair, or nulls for pairs pruned by the suffix filter."""
    totals = total_sizes.to_numpy()
    min_overlaps = -(-totals * percent // (100 + percent))
    overlaps = np.full(len(totals), -1)
    for i, packed_pair in enumerate(zip(sources, targets, strict=True)):
        x, y = (np.frombuffer(tokens.as_buffer(), np.int64) for tokens in packed_pair)
        if (
            _hamming_lower_bound(x, y, _SUFFIX_FILTER_DEPTH)
            <= len(x) + len(y) - 2 * min_overlaps[i]
        ):
            overlaps[i] = np.count_nonzero(y.take(y.searchsorted(x), mode="clip") == x)
    return pa.array(overlaps, mask=overlaps < 0), pa.array(
        totals - overlaps, mask=overlaps < 0
    )


def _hamming_lower_bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Compute the suffix filter's lower bound on Hamming distance by recursively splitting both sets at a pivot."""
    if not (depth and len(x) and len(y)):
        return abs(len(x) - len(y))
    mid = len(y) // 2
    split = int(x.searchsorted(y[mid]))
    has_pivot = int(split < len(x) and x[split] == y[mid])
    left_bound = _hamming_lower_bound(x[:split], y[:mid], depth - 1)
    return (
        left_bound
        + 1
        - has_pivot
        + _hamming_lower_bound(x[split + has_pivot :], y[mid + 1 :], depth - 1)
    )
