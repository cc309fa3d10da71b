"""Encode and decode text exactly as a SentencePiece BPE model does, using backtracking instead of merging.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*: running BPE on
the pair's characters reproduces the same two tokens. The encoder scans left to right, picks the longest token
compatible with the previous one, and backtracks when there is none. Each prefix has a unique encoding, so failed
positions are never retried and the running time is linear in the text length.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, forall, when
from sentencepiece import SentencePieceProcessor

from starloom.llm.batches import map_column_chunks, map_column_values
from starloom.llm.columns import text_bytes, with_struct_fields

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Sentinels for start of text, end of text and end of word. These bytes never occur in valid UTF-8.
_BEGIN, _END, _BREAK = b"\xfd", b"\xfe", b"\xff"
_ID_BITS = 24
_CHUNK_BYTES = 2**23
_WORD_BATCH_SIZE = 2**15
_SEGMENT_COUNT_THRESHOLD = 32
_PAIR_CACHE_SIZE = 2**19
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)
# Detects unsupported models: normalising and non-BPE models encode this text differently.
_PROBE_TEXT = (
    "  Unbelievably  straightforward tokenizations:\tＡﬁ é 12345 \U0001f9ff\n "
)


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary: piece ``scores`` and ``ids``, and the bytes each id decodes to (``surfaces``)."""

    scores: dict[str, float]
    ids: dict[str, int]
    surfaces: list[bytes]
    byte_ids: list[int]
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a model file, by default ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``. Executors don't need the file.

        The model must be BPE with byte fallback and no normalisation other than adding a leading space.
        """
        model = SentencePieceProcessor(
            model_file=path or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        surfaces, ids = [], {}
        for token_id in range(len(model)):
            if model.is_byte(token_id):
                surfaces.append(bytes([byte_ids.index(token_id)]))
            elif model.is_control(token_id) or model.is_unknown(token_id):
                surfaces.append(model.decode([token_id]).encode())
            else:
                ids[model.id_to_piece(token_id)] = token_id
                surfaces.append(
                    model.id_to_piece(token_id).replace(SPACE, " ").encode()
                )
        scores = {piece: model.get_score(token_id) for piece, token_id in ids.items()}
        vocabulary = cls(
            scores, ids, surfaces, byte_ids, model.bos_id(), model.eos_id()
        )
        if (
            min(model.bos_id(), model.eos_id()) < 0
            or not all(map(model.is_byte, byte_ids))
            or any(SPACE in piece.lstrip(SPACE) for piece in ids)
            or Encoder(vocabulary).encode([_PROBE_TEXT.encode()])[0][1:-1].tolist()
            != model.encode(_PROBE_TEXT)
        ):
            raise ValueError(
                "only BPE models with byte fallback, begin and end ids and no normalisation are supported"
            )
        return vocabulary


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the token ids of each full text, including BOS and EOS. Null text is treated as empty.

    Rows are encoded independently. An existing ``ids`` column is replaced and all others are preserved.
    """
    ids = map_column_chunks(
        text_bytes(), "array<int>", lambda: Encoder(vocabulary).encode, _CHUNK_BYTES
    )
    return docs.withColumn("ids", ids)


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the text of ``ids``. It is null if the array is null or has a null or unknown id."""
    all_ids_valid = forall(
        "ids", lambda token_id: token_id.between(0, len(vocabulary.surfaces) - 1)
    )
    decoded = map_column_values(
        when(all_ids_valid, col("ids")), "string", lambda: Decoder(vocabulary).text
    )
    return df.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, adding or replacing ``n_tokens``, ``packed_ids`` and ``decoded``.

    ``packed_ids`` holds the ids from ``encode_texts`` as little-endian 32-bit integers, ready for a training shard.
    Null text is treated as empty. Each result depends only on that row's text. Empty input gives empty output.
    """

    def make_round_trip_fn() -> Callable[[list[bytes]], Iterable[tuple]]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)
        return lambda texts: (
            (len(ids), ids.tobytes(), decoder.text(ids))
            for ids in encoder.encode(texts)
        )

    schema = "n_tokens long, packed_ids binary, decoded string"
    return with_struct_fields(
        docs, map_column_chunks(text_bytes(), schema, make_round_trip_fn, _CHUNK_BYTES)
    )


class _PairCompatibilityCache(dict):
    """Cache of whether two tokens can be adjacent. Populated lazily and cleared when full."""

    def __init__(self, vocabulary: Vocabulary):
        self._scores = vocabulary.scores
        self._spellings = {
            token_id: piece for piece, token_id in vocabulary.ids.items()
        }

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left.astype(np.int64) << _ID_BITS | right).dictionary_encode()
        is_compatible = np.fromiter(
            map(self.__getitem__, pairs.dictionary.to_numpy().tolist()), bool
        )
        return is_compatible.take(pairs.indices.to_numpy())

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        pieces = [
            self._spellings[token_id]
            for token_id in divmod(pair, 2**_ID_BITS)
            if token_id in self._spellings
        ]
        is_compatible = self[pair] = self._merged("".join(pieces)) == pieces
        return is_compatible

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges in the model's order: highest score first, leftmost on ties."""
        get_score, symbols = self._scores.get, list(text)
        merge_scores = [
            get_score(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            i = merge_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -math.inf)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return symbols


class Encoder:
    """Per-task BPE encoder for UTF-8 text. Out-of-vocabulary characters fall back to byte tokens."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self._none = len(vocabulary.surfaces)
        self._compatible = _PairCompatibilityCache(vocabulary)
        self._sizes = np.array(
            [*(max(len(surface), 1) for surface in vocabulary.surfaces), 0], np.int32
        )
        self._shorter = np.full(self._none + 1, self._none, np.int32)
        self._by_byte = np.array(vocabulary.byte_ids)
        self._by_byte[list(_BEGIN + _END)] = vocabulary.begin_id, vocabulary.end_id
        self._by_two_bytes = np.zeros((256, 256), np.int64)
        self._matcher = ahocorasick.Automaton()
        for piece, token_id in ids.items():
            prefixes = (piece[:size] for size in range(len(piece) - 1, 0, -1))
            self._shorter[token_id] = next(
                (ids[prefix] for prefix in prefixes if prefix in ids), self._none
            )
            # Short pieces match almost everywhere, so lookup tables are faster for them than the automaton.
            match tuple(surface := vocabulary.surfaces[token_id]):
                case (byte,):
                    self._by_byte[byte] = token_id
                case (first, second):
                    self._by_two_bytes[first, second] = 2 << _ID_BITS | token_id
                case _:
                    self._matcher.add_word(
                        surface.decode("latin-1"), len(surface) << _ID_BITS | token_id
                    )
        self._matcher.make_automaton()

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text, encoding each distinct word only once."""
        space = SPACE.encode()
        words = _split_words(
            b"".join(
                _BEGIN + (text and b" " + text.replace(space, b" ")) + _END
                for text in texts
            )
        )
        batches = (
            words.dictionary[i : i + _WORD_BATCH_SIZE]
            for i in range(0, len(words.dictionary), _WORD_BATCH_SIZE)
        )
        ids = np.concatenate(
            [
                self._backtrack(_BREAK.join([*np.asarray(batch), b""]))
                for batch in batches
            ]
        )
        breaks = np.flatnonzero(ids == self._by_byte[_BREAK[0]])
        encoded = pa.ListArray.from_arrays(
            np.append(0, breaks - np.arange(len(breaks))), np.delete(ids, breaks)
        )
        ids = encoded.take(words.indices).values.to_numpy().astype("<i4", copy=False)
        return np.split(ids, np.flatnonzero(ids == self._by_byte[_BEGIN[0]])[1:])

    def _longest_matches(self, data: bytes) -> np.ndarray:
        """Return the id of the longest token starting at each byte, followed by the no-token sentinel.

        Matches are packed with the length in the high bits and the id in the low bits.
        """
        hits = np.fromiter(
            chain.from_iterable(self._matcher.iter(data.decode("latin-1"))), np.int64
        )
        end_offsets = hits[0::2]
        matches = hits[1::2]
        values = np.frombuffer(data + _BREAK, np.uint8)
        longest = np.maximum(
            self._by_byte[values[:-1]], self._by_two_bytes[values[:-1], values[1:]]
        )
        np.maximum.at(longest, end_offsets + 1 - (matches >> _ID_BITS), matches)
        return np.append(longest & (2**_ID_BITS - 1), self._none).astype(np.int32)

    def _backtrack(self, data: bytes) -> np.ndarray:
        """Return the unique sequence of compatible tokens that encodes ``data``.

        The input is split into independent segments at offsets that no token spans. Steps are vectorised across
        segments while enough of them remain to justify the overhead.
        """
        longest = self._longest_matches(data)
        offsets = np.arange(len(data) + 1, dtype=np.int32)
        stop = offsets[1:][
            np.maximum.accumulate(offsets + self._sizes[longest])[:-1] == offsets[1:]
        ]
        start = position = np.append(np.int32(0), stop[:-1])
        token = longest[position]
        ending_at = np.full(len(offsets), self._none, np.int32)
        failed = np.zeros(len(offsets) // 8 + 1, np.uint8)
        while len(position) > _SEGMENT_COUNT_THRESHOLD:
            end = position + self._sizes[token]
            is_dead_end = token == self._none
            previous = np.where(position > start, ending_at[position], self._none)
            is_valid = (
                ~is_dead_end
                & (failed[end >> 3] >> (end & 7) & 1 == 0)
                & self._compatible.of(previous, token)
            )
            dead_ends = position[is_dead_end]
            np.bitwise_or.at(
                failed, dead_ends >> 3, (1 << (dead_ends & 7)).astype(np.uint8)
            )
            ending_at[dead_ends], ending_at[end[is_valid]] = self._none, token[is_valid]
            position = np.where(
                is_valid, end, position - self._sizes[previous] * is_dead_end
            )
            token = np.where(
                is_valid,
                longest[end],
                self._shorter[np.where(is_dead_end, previous, token)],
            )
            active = np.flatnonzero(position < stop)
            start = start[active]
            stop = stop[active]
            position = position[active]
            token = token[active]
        for segment in zip(
            start.tolist(), stop.tolist(), position.tolist(), token.tolist()
        ):
            self._finish(*segment, longest.data, ending_at.data, failed.data)
        return ending_at[ending_at != self._none]

    def _finish(
        self, start: int, stop: int, position: int, token: int, *tables: memoryview
    ) -> None:
        """Finish one long segment, such as a run of one character, with a scalar version of the backtracking loop."""
        longest, ending_at, failed = tables
        sizes = self._sizes.data
        shorter = self._shorter.data
        compatible = self._compatible
        no_token = self._none
        while position < stop:
            end = position + sizes[token]
            previous = ending_at[position] if position > start else no_token
            if token == no_token:
                failed[position >> 3] |= 1 << (position & 7)
                ending_at[position] = no_token
                position = position - sizes[previous]
                token = shorter[previous]
            elif (
                not failed[end >> 3] >> (end & 7) & 1
                and compatible[previous << _ID_BITS | token]
            ):
                ending_at[end] = token
                position, token = end, longest[end]
            else:
                token = shorter[token]


class Decoder:
    """Per-task decoder from token ids to text."""

    def __init__(self, vocabulary: Vocabulary):
        self._surfaces = np.array(vocabulary.surfaces, object)
        self._is_control = np.array([not surface for surface in vocabulary.surfaces])
        self._spaced = {
            token_id
            for piece, token_id in vocabulary.ids.items()
            if piece.startswith(SPACE)
        }

    def text(self, ids: Sequence[int] | None) -> str | None:
        """Decode ``ids``, dropping control tokens and the leading space. Each invalid byte becomes U+FFFD."""
        if ids is None:
            return None
        ids = np.asarray(ids, np.int64)
        boundaries = [-1, *np.flatnonzero(self._is_control[ids]), len(ids)]
        segments = [
            ids[left + 1 : right]
            for left, right in pairwise(boundaries)
            if left + 1 < right
        ]
        text = "".join(
            _decode_utf8(b"".join(self._surfaces[segment].tolist()))
            for segment in segments
        )
        return text[1:] if segments and segments[0][0] in self._spaced else text


def _split_words(data: bytes) -> pa.DictionaryArray:
    """Split before each run of spaces. No token spans these boundaries, so words can be encoded independently."""
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")).astype(np.int32)
    offsets = np.concatenate(
        [[0], spaces[np.diff(spaces, prepend=-2) > 1], [len(data)]], dtype=np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    ).dictionary_encode()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
