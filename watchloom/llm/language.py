"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language has a static tree of byte contexts built from all of its training text. A text is assigned the language
whose tree gives it the shortest code length. Counting is a single aggregation, and scoring needs no shuffle. A model
too large for one broadcast is scored block by block, and the code lengths are summed.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.llm import arrays
from watchloom.llm.frames import (
    BroadcastModel,
    annotate,
    carried,
    iter_chunks,
    run_checkpointed,
    unpack_carried_columns,
)
from watchloom.llm.texts import Texts

MAX_ORDER = 3
MAX_NODES = 4_000_000
UNDETERMINED = "und"

_ROOT = -1


@dataclass(frozen=True)
class ContextLevel:
    """Statistics for all contexts of one order. A **gram** packs a context and its next byte into a big-endian integer.

    ``excluded`` is the total count, in the next lower-order context, of all bytes observed after a context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """A static PPM model for one language, with escape method C and full exclusion."""

    def __init__(
        self, orders: np.ndarray, grams: np.ndarray, counts: np.ndarray
    ) -> None:
        self.levels: list[ContextLevel] = []
        for order in range(orders.max() + 1):
            node_idx = np.flatnonzero(orders == order)
            node_idx = node_idx[np.argsort(grams[node_idx])]
            self._add_level(grams[node_idx], counts[node_idx])

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode each gram's last byte, backing off from its longest known context."""
        bits, excluded_count, n_excluded_bytes = np.zeros((3, len(grams)))
        is_pending = np.ones(len(grams), bool)
        for order, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(is_pending)
            ctx_idx, has_context = _search_sorted(
                level.contexts, (grams[rows] & _ngram_mask(order)) >> 8
            )
            rows = rows[has_context]
            ctx_idx = ctx_idx[has_context]
            node_idx, has_gram = _search_sorted(
                level.grams, grams[rows] & _ngram_mask(order)
            )
            escape = level.distinct[ctx_idx]
            total = level.totals[ctx_idx] - excluded_count[rows] + escape
            bits[rows] += np.log2(
                total / np.where(has_gram, level.counts[node_idx], escape)
            )
            excluded_count[rows], n_excluded_bytes[rows], is_pending[rows] = (
                level.excluded[ctx_idx],
                escape,
                ~has_gram,
            )
        bits[is_pending] += np.log2(256 - n_excluded_bytes[is_pending])
        return bits

    def _add_level(self, grams: np.ndarray, counts: np.ndarray) -> None:
        context_starts = np.flatnonzero(arrays.is_run_start(grams >> 8))
        parent_counts = np.zeros_like(counts)
        if self.levels:
            parent = self.levels[-1]
            parent_counts = parent.counts[
                np.searchsorted(parent.grams, grams & _ngram_mask(len(self.levels) - 1))
            ]
        totals = np.add.reduceat(counts, context_starts)
        excluded = np.add.reduceat(parent_counts, context_starts)
        distinct = np.diff(context_starts, append=len(grams))
        self.levels.append(
            ContextLevel(
                grams, counts, grams[context_starts] >> 8, totals, distinct, excluded
            )
        )


@dataclass(frozen=True)
class ModelBlock:
    """A model shard containing the tree roots and selected branches for a subset of languages.

    A **branch** consists of all contexts that end in the same byte.
    """

    max_order: int
    languages: list[str]
    branches: dict[str, range]
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return this block's bits per text (rows) and language (columns), scoring each distinct gram only once."""
        encoded = pa.array(_encode_ngrams(texts, self.max_order)).dictionary_encode()
        unique_grams = encoded.dictionary.to_numpy()
        gram_ids = encoded.indices.to_numpy().astype(np.intp)
        sort_idx = np.argsort(unique_grams)
        branch_ids = (unique_grams[sort_idx] >> 8) & 255
        totals = np.zeros((len(texts), len(self.languages)))
        for lang, tree in self.trees.items():
            selected_idx = sort_idx[
                (branch_ids >= self.branches[lang].start)
                & (branch_ids < self.branches[lang].stop)
            ]
            bits = np.zeros(len(unique_grams))
            bits[selected_idx] = tree.code_lengths(unique_grams[selected_idx])
            totals[:, self.languages.index(lang)] = arrays.row_sums(
                bits[gram_ids], texts.offsets
            )
        return totals


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the ``languages`` sorted by name, their materialized ``nodes``, and each block's branches."""

    max_order: int
    languages: list[str]
    nodes: DataFrame
    blocks: list[dict[str, range]]

    def load(self, branches: dict[str, range]) -> ModelBlock:
        """Load one of the ``blocks`` onto the driver."""
        predicate = F.col("lang").isin(list(branches))
        for lang, ids in branches.items():
            if len(ids) < 256:
                predicate &= (
                    (F.col("lang") != lang)
                    | (_branch_id() == _ROOT)
                    | _branch_id().between(ids[0], ids[-1])
                )
        table = self.nodes.filter(predicate).toArrow()

        def build_tree(lang: str) -> ContextTree:
            lang_nodes = table.filter(pc.equal(table["lang"], lang))
            return ContextTree(
                *(lang_nodes[name].to_numpy() for name in ("order", "gram", "count"))
            )

        return ModelBlock(
            self.max_order,
            self.languages,
            branches,
            {lang: build_tree(lang) for lang in branches},
        )

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return the total code length in bits for each in-memory text (rows) and language (columns)."""
        return sum(self.load(branches).code_lengths(texts) for branches in self.blocks)


def fit_languages(
    examples: DataFrame, max_order: int = MAX_ORDER, max_nodes: int = MAX_NODES
) -> LanguageModel:
    """Fit a model by counting the byte n-grams of ``text`` per ``lang``. Rows where either is null are skipped.

    Args:
        max_order: the maximum context length in bytes, at most 6.
        max_nodes: the maximum number of nodes per broadcast block. A larger model is split without pruning and takes
            one pass over the texts per block. A single branch that exceeds the limit gets its own block.
    """
    if not 0 <= max_order <= 6:
        raise ValueError("max_order must be between 0 and 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for chunk in iter_chunks([batch.filter(pc.equal(batch["lang"], lang))]):
                    grams, counts = np.unique(
                        _encode_ngrams(Texts.of(chunk["text"]), max_order),
                        return_counts=True,
                    )
                    yield pa.record_batch(
                        [pa.repeat(lang, len(grams)), grams, counts],
                        ["lang", "gram", "count"],
                    )

    labelled = examples.select("text", "lang").dropna()
    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, gram bigint, count bigint"
    )
    max_order_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    suffixes = F.array(
        *(
            F.col("gram").bitwiseAND(_ngram_mask(order))
            for order in range(max_order + 1)
        )
    )
    by_order = max_order_counts.select(
        "lang", F.posexplode(suffixes).alias("order", "gram"), "count"
    )
    node_counts = by_order.groupBy("lang", "order", "gram").agg(
        F.sum("count").alias("count")
    )
    nodes = run_checkpointed(examples.sparkSession, lambda: node_counts)
    sizes = sorted(nodes.groupBy("lang", _branch_id()).count().collect())
    return LanguageModel(
        max_order,
        sorted({lang for lang, _, _ in sizes}),
        nodes,
        _pack_blocks(sizes, max_nodes),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict the language of every row in ``docs``, including duplicates, from its full, untruncated ``text``.

    If a text is null or has no letters, or the model has no languages, the result is ``und`` with score 0 and null
    ``code_bits``. Ties go to the language whose name sorts first. Other columns are ignored, and output columns replace
    any ``keep`` columns of the same name.

    Returns:
        The ``keep`` columns; ``lang_pred``; ``score``, its posterior probability under a uniform prior; and
        ``code_bits``, the text's code length in the predicted language.
    """
    spark = docs.sparkSession
    languages = model.languages

    def score_blocks(
        blocks: list[dict[str, range]], finalize: Callable[..., Sequence], schema: str
    ) -> DataFrame:
        *preceding, last_block = blocks
        if preceding:
            df = run_checkpointed(
                spark,
                lambda: score_blocks(
                    preceding, emit_partial, "text string, bits array<double>"
                ),
            )
        else:
            df = docs.select(carried(keep), "text")
        broadcast_block = BroadcastModel(spark, model.load(last_block))

        def accumulate_bits(texts: pa.Array, acc: pa.Array | None = None) -> Sequence:
            bits = broadcast_block.value.code_lengths(Texts.of(texts))
            return finalize(
                texts,
                (
                    bits
                    if acc is None
                    else bits + acc.flatten().to_numpy().reshape(bits.shape)
                ),
            )

        return annotate(df, df.columns[1:], accumulate_bits, schema, ["carried"])

    def emit_partial(texts: pa.Array, bits: np.ndarray) -> tuple:
        return texts, arrays.to_list_array(
            len(languages) * np.arange(len(texts) + 1), bits.ravel()
        )

    def predict(texts: pa.Array, bits: np.ndarray) -> tuple:
        labels = pa.array([*languages, UNDETERMINED])
        best_idx = np.full(len(texts), len(labels) - 1)
        score = np.zeros(len(texts))
        min_bits = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_scorable = has_letter & (len(labels) > 1)
        if is_scorable.any():
            bits = bits[is_scorable]
            best_idx[is_scorable], min_bits[is_scorable] = bits.argmin(
                axis=1
            ), bits.min(axis=1)
            score[is_scorable] = 1 / np.exp2(min_bits[is_scorable, None] - bits).sum(
                axis=1
            )
        return labels.take(best_idx), score, pa.array(min_bits, mask=~is_scorable)

    return unpack_carried_columns(
        score_blocks(
            model.blocks, predict, "lang_pred string, score double, code_bits double"
        )
    )


def _branch_id() -> Column:
    return F.when(F.col("order") == 0, _ROOT).otherwise(
        F.shiftright("gram", 8).bitwiseAND(255)
    )


def _pack_blocks(
    sizes: Sequence[tuple[str, int, int]], max_nodes: int
) -> list[dict[str, range]]:
    """Greedily pack sorted (language, branch, size) rows into blocks. A branch needs only its root for backoff."""
    blocks, block_size = [{}], 0
    for lang, lang_rows in groupby(sizes, lambda row: row[0]):
        (_, _, root_size), *branches = lang_rows
        start = 0
        for _, branch, size in branches or [(lang, 0, 0)]:
            if (
                block_size
                and block_size + size + (0 if lang in blocks[-1] else root_size)
                > max_nodes
            ):
                if lang in blocks[-1]:
                    blocks[-1][lang], start = range(start, branch), branch
                blocks.append({})
                block_size = 0
            block_size += size + (0 if lang in blocks[-1] else root_size)
            blocks[-1][lang] = range(start, 256)
    return blocks


def _ngram_mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def _encode_ngrams(texts: Texts, order: int) -> np.ndarray:
    """Pack each byte and its context into an integer. Texts are left-padded with 0xFF, which never occurs in UTF-8."""
    padded = np.concatenate((np.zeros(7, np.uint8), texts.data, np.zeros(1, np.uint8)))
    grams = np.ndarray(len(texts.data), ">i8", padded, strides=(1,)) & _ngram_mask(
        order
    )
    for pos in range(order):
        grams[texts.offsets[:-1][texts.lengths > pos] + pos] |= _ngram_mask(
            order
        ) ^ _ngram_mask(pos)
    return grams


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values
