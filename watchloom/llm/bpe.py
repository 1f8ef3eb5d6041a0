"""Token encoding and decoding for byte-level BPE vocabularies with an end-of-word suffix.

These tokenizers discard whitespace, so a text's tokens are the concatenation of its words' tokens. Each task encodes
a distinct word once (``merge_trees``) and stores the result in a bounded cache. There is no shuffle, and only the
vocabulary is broadcast. Token ids use the format training loops read: contiguous little-endian uint32 values.
"""

import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from watchloom.llm import arrays
from watchloom.llm.frames import BroadcastModel, annotate
from watchloom.llm.merge_trees import Merges
from watchloom.llm.texts import Texts

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Text below this code point is already NFC, and its character classes and casing are the same in all Unicode versions.
_FIRST_COMBINING_MARK = "\N{COMBINING GRAVE ACCENT}"
_MAX_CACHE_BYTES = 64 << 20
# Approximate memory overhead per cache entry, excluding the word's bytes and token ids.
_WORD_OVERHEAD_BYTES = 130


class Vocabulary:
    """BPE tokens and merge rules loaded from a ``tokenizers`` JSON file."""

    def __init__(self, path: str | None = None) -> None:
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        config = json.loads(content)
        model = config["model"]
        normalizers = (config["normalizer"] or {}).get("normalizers")
        if (
            not model.get("end_of_word_suffix")
            or normalizers != _NORMALIZERS
            or config["decoder"]
        ):
            raise ValueError(
                "only lower-casing BPE vocabularies with word ends and no decoder are supported"
            )

        tokenizer = Tokenizer.from_str(content)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer[0]
        self._pattern = regex.compile(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(regex.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

        token_to_id = model["vocab"]
        self._merges = Merges(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in model["merges"]
            ]
        )
        self._inner_ids = np.array([token_to_id[char] for char in _bytes_to_unicode()])
        self._final_ids = np.array(
            [
                token_to_id[char + model["end_of_word_suffix"]]
                for char in _bytes_to_unicode()
            ]
        )
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))],
            pa.large_string(),
        )

    def encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of each whitespace-delimited word."""
        pieces = []
        word_offsets = [0]
        special_ids_by_index = {}
        has_special = self._special_pattern.search(
            b" ".join(words).decode(errors="replace")
        )
        for word in words:
            text = word.decode(errors="replace")
            if has_special:
                *parts, text = self._special_pattern.split(text)
                for plain_text, token in zip(parts[::2], parts[1::2], strict=True):
                    pieces += self._pieces(plain_text)
                    special_ids_by_index[len(pieces)] = self._special[token]
                    # Single-byte placeholder for the special token.
                    pieces.append("?")
            pieces += self._pieces(text)
            word_offsets.append(len(pieces))

        flat = Texts.of(pa.array(pieces, pa.large_string()))
        symbols = self._inner_ids[flat.data]
        last_indices = flat.offsets[1:] - 1
        symbols[last_indices] = self._final_ids[flat.data[last_indices]]
        symbols[last_indices[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        ids, offsets = self._merges.apply(symbols, flat.offsets)
        return (
            Texts(
                ids.astype(_TOKEN_ID_DTYPE).view(np.uint8),
                offsets[word_offsets] * _TOKEN_ID_DTYPE.itemsize,
            )
            .to_arrow()
            .to_pylist()
        )

    def decode(self, packed_ids: Texts) -> pa.Array:
        """Decode each row of packed ids to space-separated tokens, skipping out-of-vocabulary ids."""
        ids = packed_ids.data.view(_TOKEN_ID_DTYPE)
        offsets = packed_ids.offsets // _TOKEN_ID_DTYPE.itemsize
        if not (in_vocabulary := ids < len(self._tokens)).all():
            ids = ids[in_vocabulary]
            offsets = arrays.lengths_to_offsets(in_vocabulary)[offsets]
        return pc.binary_join(
            arrays.to_list_array(offsets, self._tokens.take(ids)),
            pa.scalar(" ", pa.large_string()),
        )

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize. Non-Latin text uses the loaded tokenizer's own rules and Unicode version."""
        if text.isascii() or max(text) < _FIRST_COMBINING_MARK:
            return self._pattern.findall(text.lower())
        return [
            piece
            for piece, _ in self._splitter.pre_tokenize_str(
                self._normalizer.normalize_str(text)
            )
        ]


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize the full ``text`` of each row in ``docs_df``, including duplicate rows.

    Special tokens are recognized in the input but never added. There is no truncation or padding, regardless of text
    or word length. Null or empty text yields no tokens. Pairs of equal rank are merged leftmost first. Other columns
    are ignored, and an output column overwrites a ``keep`` column of the same name.

    Returns:
        The ``keep`` columns, ``n_tokens`` and the packed ``token_ids``, plus ``decoded`` if ``with_decoded`` is set.
    """
    broadcast_vocab = BroadcastModel(docs_df.sparkSession, vocabulary)
    word_cache = _WordCache()

    def encode_batch(column: pa.Array) -> list:
        words = Texts.of(column).words()
        word_ids, distinct_words = words.encoded()
        word_tokens = Texts.of(
            word_cache.encode(distinct_words.to_pylist(), broadcast_vocab.value).take(
                word_ids
            )
        )
        packed_ids = Texts(word_tokens.data, word_tokens.offsets[words.offsets])
        columns = [
            packed_ids.lengths // _TOKEN_ID_DTYPE.itemsize,
            packed_ids.to_arrow(),
        ]
        return (
            [*columns, broadcast_vocab.value.decode(packed_ids)]
            if with_decoded
            else columns
        )

    schema = "n_tokens bigint, token_ids binary"
    return annotate(
        docs_df,
        ["text"],
        encode_batch,
        f"{schema}, decoded string" if with_decoded else schema,
        keep,
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode packed ``token_ids``. Return the ``keep`` columns and ``decoded``, which is empty for null or empty ids."""
    broadcast_vocab = BroadcastModel(df.sparkSession, vocabulary)
    return annotate(
        df,
        ["token_ids"],
        lambda ids: [broadcast_vocab.value.decode(Texts.of(ids))],
        "decoded string",
        keep,
    )


class _WordCache:
    """Per-task cache of packed token ids by word, cleared when it exceeds the size limit."""

    def __init__(self) -> None:
        self._ids: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, words: list[bytes], vocabulary: Vocabulary) -> pa.Array:
        if self._bytes > _MAX_CACHE_BYTES:
            self._ids, self._bytes = {}, 0
        cache_misses = [word for word in words if word not in self._ids]
        ids = vocabulary.encode_words(cache_misses)
        self._ids.update(zip(cache_misses, ids, strict=True))
        self._bytes += (
            sum(map(len, cache_misses))
            + sum(map(len, ids))
            + len(cache_misses) * _WORD_OVERHEAD_BYTES
        )
        return pa.array([self._ids[word] for word in words], pa.large_binary())


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 to itself, the rest to consecutive code points from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(0x100)
    ]
