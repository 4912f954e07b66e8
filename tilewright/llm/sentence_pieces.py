"""SentencePiece BPE encoding, using dynamic programming over prefixes, and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that running BPE on
the pair's text alone yields the same two tokens. Each prefix of a text therefore has exactly one possible last token:
of the pieces ending there (found with an Aho-Corasick automaton), the one compatible with the last token of the prefix
that precedes it. The encoder fills a table of these last tokens left to right, then backtracks to recover the ids.

The ``sentencepiece`` package is only used to load the model file on the machine that submits the job.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tilewright.llm.arrays import (
    to_binary_array,
    map_text_chunks,
    list_lengths,
    lengths_to_offsets,
    chunk_by_size,
    text_bytes,
)

_SPACE_MARK = "▁"
_CHUNK_BYTES = 2**21
# A task clears its word cache or token-pair cache once it reaches this many entries.
_MAX_CACHE_ENTRIES = 300_000
# Prefix table sentinel for the empty prefix, and for an out-of-vocabulary character that is not part of any merge.
_NO_TOKEN = -1
# Python's surrogateescape handler maps invalid UTF-8 bytes to these surrogates; each becomes one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with space markers replaced by plain spaces. All lists except ``byte_ids`` are indexed by id."""

    ids: dict[str, int]
    scores: list[float]
    surfaces: list[bytes]
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE model, raising ``ValueError`` if it is unsupported.

        The model must use byte fallback and apply no normalization other than adding a leading space.
        """
        model = SentencePieceProcessor(model_file=path)
        all_ids = range(model.get_piece_size())
        special_checks = model.is_control, model.is_unknown, model.is_byte
        ids = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in all_ids
            if not any(f(i) for f in special_checks)
        }
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = "A  ﬁ \t "
        if model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK):
            raise ValueError(f"{path} normalises text, which is not supported")
        if not all(map(model.is_byte, byte_ids)) or any(map(model.is_unused, all_ids)):
            raise ValueError(f"{path} has no byte fallback, or has unused pieces")
        if any(re.search("[^ ] ", piece) for piece in ids):
            raise ValueError(f"{path} has pieces that span words")
        id_to_bytes = {i: piece.encode() for piece, i in ids.items()} | {
            i: bytes([b]) for b, i in enumerate(byte_ids)
        }
        surfaces = [
            id_to_bytes[i] if i in id_to_bytes else model.decode([i]).encode()
            for i in all_ids
        ]
        return cls(ids, [model.get_score(i) for i in all_ids], surfaces, byte_ids)


class _TokenCompatibilityCache(dict):
    """Lazily computed mapping from ``left * size + right`` to whether token ``right`` can follow ``left``."""

    def __init__(self, model: PieceModel):
        self.size = len(model.scores)
        self._pieces = {token: piece for piece, token in model.ids.items()}
        self._scores = {
            piece: model.scores[token] for piece, token in model.ids.items()
        }
        self._histories: dict[int, list[tuple[str, str, float]]] = {}

    def _history(self, token: int) -> list[tuple[str, str, float]]:
        """Return the BPE merge history of a token's text: (first part, last part, next merge score) at each step."""
        if token not in self._histories:
            parts = list(self._pieces[token])
            states = []
            best_score = 0.0
            while best_score > -math.inf:
                scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in pairwise(parts)
                ] or [-math.inf]
                merge_idx = scores.index(best_score := max(scores))
                states.append((parts[0], parts[-1], best_score))
                parts[merge_idx : merge_idx + 2] = [
                    "".join(parts[merge_idx : merge_idx + 2])
                ]
            self._histories[token] = states
        return self._histories[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between the two tokens.

        Replays both merge histories, highest score first, with ties going to the leftmost merge.
        """
        left_history = self._history(left)
        right_history = self._history(right)
        i = 0
        j = 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        left, right = divmod(pair, self.size)
        is_reachable = self._history(right)[-1][0] == self._pieces[right]
        self[pair] = compatible = is_reachable and (
            left == _NO_TOKEN or self._stay_apart(left, right)
        )
        return compatible


class Encoder:
    """Encodes batches of texts. Pieces never span words, so each distinct word only needs to be encoded once."""

    def __init__(self, model: PieceModel):
        self._byte_ids = model.byte_ids
        self._compatible = _TokenCompatibilityCache(model)
        self._known: dict[str, tuple[int, ...]] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, token in model.ids.items():
            self._automaton.add_word(piece, (token, len(piece)))
        self._automaton.make_automaton()
        self._lengths = {token: len(piece) for piece, token in model.ids.items()}

    def _encode_word(self, word: str) -> tuple[int, ...]:
        compatible = self._compatible
        vocab_size = self._compatible.size
        # last_tokens[i] is the last token of word[: i + 1]; the extra entry, at index -1, represents the empty prefix.
        last_tokens = [_NO_TOKEN] * (len(word) + 1)
        for end, (token, length) in self._automaton.iter(word):
            if (
                last_tokens[end] == _NO_TOKEN
                and compatible[last_tokens[end - length] * vocab_size + token]
            ):
                last_tokens[end] = token
        reversed_ids, end = [], len(word) - 1
        while end >= 0:
            if (token := last_tokens[end]) == _NO_TOKEN:
                reversed_ids += [
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                ]
                end -= 1
            else:
                reversed_ids.append(token)
                end -= self._lengths[token]
        ids = tuple(reversed_ids[::-1])
        if len(word) <= 32:
            self._known[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        if len(self._known) >= _MAX_CACHE_ENTRIES:
            self._known.clear()
        normalized = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), _SPACE_MARK, " "
        )
        data, offsets = text_bytes(
            pc.if_else(
                pc.equal(normalized, ""),
                "",
                pc.binary_join_element_wise("", normalized, " "),
            )
        )
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        encoded = [
            self._known.get(w) or self._encode_word(w)
            for w in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        token_lookup = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths),
            np.fromiter(chain.from_iterable(encoded), np.int32),
        )
        word_tokens = token_lookup.take(words.indices)
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(np.searchsorted(word_offsets, offsets)),
            word_tokens.values,
        )


class Decoder:
    """Decodes batches of token id lists."""

    def __init__(self, model: PieceModel):
        # The second half of the table holds each token's start-of-text form, without the space added by the encoder.
        space_prefixed = {
            token for piece, token in model.ids.items() if piece.startswith(" ")
        }
        start_surfaces = [
            surface[1:] if token in space_prefixed else surface
            for token, surface in enumerate(model.surfaces)
        ]
        self._surfaces = pa.array(model.surfaces + start_surfaces, pa.binary())
        self._is_visible = np.array([bool(surface) for surface in model.surfaces])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().to_numpy().astype(np.int32)
        offsets = lengths_to_offsets(list_lengths(id_lists))
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._is_visible):
            raise ValueError("an id lies outside the vocabulary")
        is_visible = self._is_visible[ids]
        visible_idx = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible_idx = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
        ids[first_visible_idx[first_visible_idx < offsets[1:]]] += len(self._is_visible)
        data, byte_offsets = text_bytes(self._surfaces.take(ids))
        # A control token terminates a run of byte tokens, so decode the segments between them separately.
        bounds = np.union1d(offsets, np.flatnonzero(~is_visible))
        buffer = data.tobytes()
        segments = pa.array(
            [
                _decode_utf8(buffer[a:b])
                for a, b in pairwise(byte_offsets[bounds].tolist())
            ],
            pa.string(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(bounds, offsets), segments), ""
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode a text as token ids, without truncation or BOS/EOS tokens. A null or empty text yields an empty array.

    Merges with equal scores are applied left to right. Rows are encoded independently, so duplicates get the same ids.
    """

    @F.arrow_udf("array<int>")
    def piece_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        return (
            map_text_chunks(encoder.encode, texts, _CHUNK_BYTES) for texts in batches
        )

    return piece_ids(F.make_valid_utf8(text))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids. Nulls and control tokens produce no text; out-of-range ids raise an error."""

    @F.arrow_udf("string")
    def piece_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for id_lists in batches:
            yield from (
                decoder.decode(id_lists[rows])
                for rows in chunk_by_size(list_lengths(id_lists), _CHUNK_BYTES)
            )

    return piece_text(F.array_compact(ids))


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Encode and decode a text in one Python UDF instead of two, returning a struct of ``ids`` and ``decoded``."""

    @F.arrow_udf("ids array<int>, decoded string")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(model), Decoder(model)
        for texts in batches:
            for rows in chunk_by_size(np.diff(text_bytes(texts)[1]), _CHUNK_BYTES):
                ids = encoder.encode(texts[rows])
                yield pa.StructArray.from_arrays(
                    [ids, decoder.decode(ids)], ["ids", "decoded"]
                )

    return pieces(F.make_valid_utf8(text))
