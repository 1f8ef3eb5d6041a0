"""Restores words obfuscated with homoglyphs, inserted separators or repeated letters.

The observed text is modeled as the output of a noisy channel. Each character can be kept, replaced by a letter it
resembles, or deleted, and these candidates form a lattice. The Viterbi algorithm finds the minimum-cost path under the
channel model and a character trigram model of the corpus. Costs are negative log-probabilities scaled by 100.

Text is decoded in **units**: a whitespace-delimited token, or a run of space-separated single characters.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.llm import arrays
from watchloom.llm.frames import BroadcastModel, annotate, iter_chunks
from watchloom.llm.texts import Texts, Words

# Maps each symbol to the letters it commonly replaces.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Characters inserted between letters to break up a word.
SEPARATORS = " *-./_~"

# Substitution costs: for homoglyphs in general, and for a word-final exclamation mark.
_LOOK_ALIKE_COST, _CLOSING_MARK_COST = 150, 700
# Deletion costs: low for a separator between single characters or a repeat in a run of three or more, otherwise high.
_LIKELY_DROP_COST, _UNLIKELY_DROP_COST = 50, 500
_NO_CANDIDATE = -1
_EPSILON = 0xFFFFFFFF

# The model's alphabet is ASCII. Other characters are hashed to the ids of uppercase letters and control codes.
_ALPHABET_SIZE = 128
_SHARED_SYMBOL_IDS = np.array([*range(ord(" ")), *range(ord("A"), ord("Z") + 1)])
_START_STATE = ord(" ") * _ALPHABET_SIZE + ord(" ")
# Longer units are decoded in segments of this many characters to bound the number of Viterbi steps.
_SEGMENT_LENGTH = 64


class CharacterModel:
    """Character trigram language model with Witten-Bell smoothing, stored as a cost per trigram."""

    def __init__(self, counts: np.ndarray) -> None:
        trigrams = counts.reshape(_ALPHABET_SIZE, _ALPHABET_SIZE, _ALPHABET_SIZE)
        probs = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
        for ngram_counts in (trigrams.sum(axis=(0, 1)), trigrams.sum(axis=0), trigrams):
            n_types = np.maximum(
                np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
            )
            probs = (ngram_counts + n_types * probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + n_types
            )
        self.costs = np.round(-100 * np.log(probs)).astype(np.int16).ravel()

    def restore(self, texts: Texts) -> Texts:
        """Return the most likely original texts, lowercased and with one space after each unit.

        Duplicate units are decoded only once.
        """
        units = _split_units(texts)
        unit_ids, distinct_units = units.encoded()
        code_points, offsets = _to_code_points(distinct_units)
        candidates, costs = build_lattice(code_points, offsets)

        n_segments = -(-np.diff(offsets) // _SEGMENT_LENGTH)
        starts = np.repeat(
            offsets[:-1], n_segments
        ) + _SEGMENT_LENGTH * arrays.concat_ranges(
            np.zeros_like(n_segments), n_segments
        )
        segment_offsets = np.append(starts, len(code_points))
        is_ambiguous = (
            arrays.row_sums(
                (costs[1:] != _NO_CANDIDATE).any(axis=0), segment_offsets, np.int32
            )
            > 0
        )
        decoded = self.cheapest_paths(
            candidates,
            costs,
            starts[is_ambiguous],
            np.diff(segment_offsets)[is_ambiguous],
        )

        decoded[offsets[1:] - 1] = ord("\n")
        data = np.frombuffer(
            decoded[decoded != _EPSILON].tobytes().decode("utf-32-le").encode(),
            np.uint8,
        ).copy()
        ends = np.flatnonzero(data == ord("\n"))
        data[ends] = ord(" ")
        restored = Texts.of(
            Texts(data, np.append(0, ends + 1)).to_arrow().take(unit_ids)
        )
        return Texts(restored.data, restored.offsets[units.offsets])

    def cheapest_paths(
        self,
        candidates: np.ndarray,
        costs: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Run Viterbi decoding on the given lattice segments. All other positions keep their first candidate.

        Each step is vectorized across segments. Of the paths ending in the same two characters, only the one with
        the lowest cost is extended.
        """
        segment = np.arange(len(starts))
        state = np.full(len(starts), _START_STATE)
        path_cost = np.zeros(len(starts), np.int64)
        active, backpointers = segment, []
        for step in range(lengths.max(initial=0)):
            path, candidate_index = np.nonzero(
                costs[:, starts[segment[active]] + step].T != _NO_CANDIDATE
            )
            parent = active[path]
            segment, state = segment[parent], state[parent]
            position = starts[segment] + step
            candidate = candidates[candidate_index, position]
            trigram = state * _ALPHABET_SIZE + to_symbol_ids(candidate)
            is_emitted = candidate != _EPSILON
            path_cost = (
                path_cost[parent]
                + costs[candidate_index, position]
                + self.costs[trigram] * is_emitted
            )
            is_final = lengths[segment] == step + 1
            state = np.where(is_emitted, trigram % _ALPHABET_SIZE**2, state) * ~is_final

            state_keys = segment * _ALPHABET_SIZE**2 + state
            order = np.argsort(state_keys << 24 | path_cost, kind="stable")
            best = order[arrays.is_run_start(state_keys[order])]
            active = best[~is_final[best]]
            backpointers.append((parent, position, candidate, best[is_final[best]]))

        decoded = candidates[0].copy()
        backtrace = np.zeros(0, np.int64)
        for parent, position, candidate, finished in reversed(backpointers):
            backtrace = np.concatenate((backtrace, finished))
            decoded[position[backtrace]] = candidate[backtrace]
            backtrace = parent[backtrace]
        return decoded


def fit_character_model(docs_df: DataFrame) -> CharacterModel:
    """Fit a character trigram model on the full ``text`` of every document. The model has a fixed size of 4 MB.

    Units that look obfuscated are excluded so that common obfuscations are not learned as normal text.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_ALPHABET_SIZE**3, np.int64)
        for chunk in iter_chunks(batches):
            unit_ids, distinct_units = _split_units(Texts.of(chunk.column(0))).encoded()
            code_points, offsets = _to_code_points(distinct_units)
            weights = np.bincount(unit_ids) * ~_looks_obfuscated(code_points, offsets)
            np.add.at(
                counts,
                _encode_trigrams(code_points, offsets),
                np.repeat(weights, np.diff(offsets)),
            )
        observed_trigrams = np.flatnonzero(counts)
        yield pa.record_batch(
            {"trigram": observed_trigrams, "count": counts[observed_trigrams]}
        )

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_trigrams, "trigram bigint, count bigint"
    )
    table = (
        partial_counts_df.groupBy("trigram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    return CharacterModel(
        np.bincount(
            table["trigram"].to_numpy(), table["count"].to_numpy(), _ALPHABET_SIZE**3
        )
    )


def restore_texts(
    docs_df: DataFrame, model: CharacterModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Deobfuscate each full ``text``. Return the ``keep`` columns and ``restored``, which is empty for null text."""
    broadcast_model = BroadcastModel(docs_df.sparkSession, model)
    return annotate(
        docs_df,
        ["text"],
        lambda column: [broadcast_model.value.restore(Texts.of(column)).to_arrow()],
        "restored string",
        keep,
    )


def build_lattice(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character (identity, two substitutions, deletion) and their channel costs."""
    candidates = np.full((4, len(code_points)), _EPSILON, np.uint32)
    costs = np.full((4, len(code_points)), _NO_CANDIDATE, np.int16)
    candidates[0], costs[0] = code_points, 0
    is_letter = _is_letter(code_points)
    # Units with no letters, such as numbers, are left unchanged.
    in_word = np.repeat(
        arrays.row_sums(is_letter, offsets, np.int32) > 0, np.diff(offsets)
    )
    in_word[offsets[1:] - 1] = False
    nonletter_positions = np.flatnonzero(in_word & ~is_letter)

    for symbol, letters in HOMOGLYPHS.items():
        positions = nonletter_positions[code_points[nonletter_positions] == ord(symbol)]
        cost = np.where(
            (symbol == "!") & ~in_word[positions + 1],
            _CLOSING_MARK_COST,
            _LOOK_ALIKE_COST,
        )
        for candidate_index, letter in enumerate(letters, 1):
            (
                candidates[candidate_index, positions],
                costs[candidate_index, positions],
            ) = (ord(letter), cost)

    is_repeat = in_word & ~arrays.is_run_start(code_points)
    positions = np.flatnonzero(is_repeat & (is_letter | (costs[1] != _NO_CANDIDATE)))
    costs[3, positions] = np.where(
        is_repeat[positions - 1] | is_repeat[positions + 1],
        _LIKELY_DROP_COST,
        _UNLIKELY_DROP_COST,
    )

    positions = nonletter_positions[
        np.isin(code_points[nonletter_positions], [*map(ord, SEPARATORS)])
    ]
    is_boundary = ~in_word
    is_boundary[positions] = True
    positions = positions[in_word[positions - 1] & in_word[positions + 1]]
    costs[3, positions] = np.where(
        is_boundary[positions - 2] | is_boundary[positions + 2],
        _LIKELY_DROP_COST,
        _UNLIKELY_DROP_COST,
    )
    return candidates, costs


def to_symbol_ids(code_points: np.ndarray) -> np.ndarray:
    """Map lowercase code points to symbol ids in the model's alphabet."""
    symbols = code_points.astype(np.int32)
    non_ascii = np.flatnonzero(code_points >= _ALPHABET_SIZE)
    symbols[non_ascii] = _SHARED_SYMBOL_IDS[
        code_points[non_ascii] % len(_SHARED_SYMBOL_IDS)
    ]
    return symbols


def _is_letter(code_points: np.ndarray) -> np.ndarray:
    return (code_points - ord("a") < 26) | (code_points >= 0xC0)


def _looks_obfuscated(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Check whether each unit has a letter immediately after a homoglyph or a likely deletion."""
    _, costs = build_lattice(code_points, offsets)
    is_suspicious = (
        (costs[1] != _NO_CANDIDATE) | (costs[3] == _LIKELY_DROP_COST)
    ) & np.roll(_is_letter(code_points), -1)
    return arrays.row_sums(is_suspicious, offsets, np.int32) > 0


def _split_units(texts: Texts) -> Words:
    words = texts.words()
    lengths = words.ends - words.starts
    first_byte = texts.data[words.starts]
    last_byte = texts.data[words.ends - 1]
    first_char_width = 1 + (first_byte >= 0xC0).view(np.int8) + (first_byte >= 0xE0)
    is_single_char = lengths == first_char_width
    # The last letter of a spaced-out word may have trailing punctuation.
    can_end_run = is_single_char | (lengths == first_char_width + 1) & (
        last_byte < ord("A")
    )
    continues_run = np.zeros(len(lengths) + 1, bool)
    continues_run[1:-1] = (
        is_single_char[:-1]
        & can_end_run[1:]
        & (words.starts[1:] - words.ends[:-1] == 1)
    )
    continues_run[1:-1] &= texts.data[words.ends[:-1]] == ord(" ")
    continues_run[words.offsets] = False
    merge_with_previous = continues_run & (
        np.roll(continues_run, 1) | np.roll(continues_run, -1)
    )
    starts = words.starts[~merge_with_previous[:-1]]
    return Words(
        texts,
        starts,
        words.ends[~merge_with_previous[1:]],
        np.searchsorted(starts, texts.offsets),
    )


def _to_code_points(units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the lowercased units, with a space appended to each unit."""
    flat = Texts.of(units)
    lines = (
        np.insert(flat.data, flat.offsets[1:], ord("\n"))
        .tobytes()
        .decode(errors="replace")
        .lower()
    )
    code_points = np.frombuffer(lines.encode("utf-32-le"), np.uint32).copy()
    ends = np.flatnonzero(code_points == ord("\n"))
    code_points[ends] = ord(" ")
    return code_points, np.append(0, ends + 1)


def _encode_trigrams(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    symbols = to_symbol_ids(code_points)
    states = np.roll(symbols, 2) * _ALPHABET_SIZE + np.roll(symbols, 1)
    states[offsets[:-1]] = _START_STATE
    return states * _ALPHABET_SIZE + symbols
