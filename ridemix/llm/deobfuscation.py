"""Restore obfuscated words such as ``1d10t``, ``s t u p i d`` and ``mooooron``.

Obfuscation is modelled as a noisy channel that substitutes homoglyphs, inserts separators and
repeats letters. Each suspicious token is expanded into a lattice of candidates, and Viterbi finds
the most likely decoding under the channel and a character n-gram model trained on the corpus.
The original token is always a candidate, so ordinary words are preserved.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemix.llm.expressions import text_or_empty
from ridemix.llm.tasks import Batches, rebatch_by_bytes, map_batches

BLOCK_BYTES = 1 << 20

# Separates texts within a block. This byte never occurs in valid UTF-8.
TEXT_DELIMITER = 0xFF

# Candidate letters for each homoglyph, and the separators inserted to obfuscate a word.
_HOMOGLYPHS = {
    b"0": b"o",
    b"1": b"il",
    b"2": b"z",
    b"3": b"e",
    b"4": b"a",
    b"5": b"s",
    b"6": b"bg",
    b"7": b"t",
    b"8": b"b",
    b"9": b"g",
    b"!": b"i",
    b"$": b"s",
    b"*": b"aeiou",
    b"+": b"t",
    b"@": b"a",
    b"|": b"il",
}
_SEPARATORS = b" ._-*"

# Channel costs as negative log probabilities, given that the token already looks obfuscated.
_SWAPPED = 1.5
_MEANT_AS_IT_IS = 5.0
_CLOSING_MARK = 0.5
_PULLED_APART, _TRUE_BREAK = 0.7, 1.5
_DOUBLED, _DRAWN_OUT = 6.0, 0.1

# The alphabet has 32 symbols: 0 for word boundaries, a to z, and five classes of non-ASCII bytes.
_ORDER, _SYMBOL_BITS = 4, 5
_NUM_SYMBOLS = 1 << _SYMBOL_BITS
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_ORDER - 1)
_BYTE_TO_SYMBOL = bytes(
    (
        byte - 96
        if 97 <= byte <= 122
        else 27 + byte % 5 if 128 <= byte < TEXT_DELIMITER else 0
    )
    for byte in range(256)
)
_SMOOTHING_COUNT = 8.0
_UNUSUAL_REPEAT_COST = 7.0


def join_lowercase_texts(texts: pa.ChunkedArray) -> bytes:
    """Lowercase and join texts as UTF-8, with :data:`TEXT_DELIMITER` between and around them."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return bytes([TEXT_DELIMITER]).join([b"", *lowercased, b""])


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train a within-word character 4-gram model on ``text``; return negative log probabilities.

    Counts are aggregated in Spark into a table of 32^4 entries, regardless of corpus size. Rare
    contexts are smoothed with lower-order estimates, and an empty corpus gives uniform costs.
    """
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS)
    counts_df = map_batches(
        docs.select(text_or_empty().alias("text")), _count, "gram long, n long"
    )
    totals = counts_df.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    counts[0] = 0
    probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for order in range(1, _ORDER + 1):
        ngram_counts = counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
        context_counts = ngram_counts.sum(axis=-1, keepdims=True)
        probs = (ngram_counts + _SMOOTHING_COUNT * probs) / (
            context_counts + _SMOOTHING_COUNT
        )
    costs = -np.log(probs.ravel()).astype(np.float32)
    costs[0] = 0
    return costs


def _encode_symbols(data: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(_BYTE_TO_SYMBOL), np.uint8)


def _byte_mask(data: bytes, charset: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in charset for byte in range(256))), bool
    )


def _shift(values: np.ndarray, offset: int) -> np.ndarray:
    """Return ``values[i + offset]`` for each index ``i``, or zero where out of bounds."""
    result = np.zeros_like(values)
    overlap = max(len(values) - abs(offset), 0)
    result[max(-offset, 0) :][:overlap] = values[max(offset, 0) :][:overlap]
    return result


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Pack each symbol and its context into an n-gram id, without crossing the start of a word."""
    ngrams, in_word = symbols.astype(np.int32), True
    for lag in range(1, _ORDER):
        prev_symbols = _shift(symbols, -lag) * in_word
        ngrams |= prev_symbols.astype(np.int32) << lag * _SYMBOL_BITS
        in_word = prev_symbols > 0
    return ngrams


def _count(batches: Batches) -> Batches:
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS, np.int64)
    for docs in rebatch_by_bytes(batches, "text", BLOCK_BYTES):
        np.add.at(
            counts,
            _encode_ngrams(_encode_symbols(join_lowercase_texts(docs["text"]))),
            1,
        )
    ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngrams, "n": counts[ngrams]})


class Deobfuscator:
    """Decodes suspicious tokens using a character n-gram model."""

    def __init__(self, costs: np.ndarray) -> None:
        self._costs = costs
        self._read_short = lru_cache(maxsize=1 << 16)(self._likeliest_reading)

    def restore(self, data: bytes) -> bytes:
        """Replace each suspicious token in lowercase UTF-8 with its most likely decoding."""
        parts, prev_end = [], 0
        for start, end in self._suspicious_tokens(data).tolist():
            decode = self._read_short if end - start <= 32 else self._likeliest_reading
            parts += [data[prev_end:start], decode(data[start:end])]
            prev_end = end
        return b"".join([*parts, data[prev_end:]])

    def _suspicious_tokens(self, data: bytes) -> np.ndarray:
        """Find token spans with homoglyphs next to letters, inner separators or unusual repeats."""
        raw = np.frombuffer(data, np.uint8)
        symbols = _encode_symbols(data)
        letter = symbols > 0
        digit = _byte_mask(data, b"0123456789")
        homoglyph = _byte_mask(data, b"".join(_HOMOGLYPHS))
        separator = _byte_mask(data, _SEPARATORS)
        token_char = letter | homoglyph
        alnum = letter | digit

        isolated = token_char & ~separator & ~_shift(alnum, -1) & ~_shift(alnum, 1)
        between_isolated = separator & _shift(isolated, -1) & _shift(isolated, 1)
        spaced = between_isolated & (
            _shift(between_isolated, -2) | _shift(between_isolated, 2)
        )
        gap = spaced | separator & (raw != ord(" ")) & _shift(alnum, -1) & _shift(
            alnum, 1
        )

        repeated = letter & (raw < 128) & (raw == _shift(raw, -1))
        flags = (gap | homoglyph) & _shift(letter, 1) | repeated & _shift(repeated, -1)
        flags |= _shift(letter, -1) & (
            digit | _byte_mask(data, b"$@") & ~_shift(homoglyph, 2)
        )
        flags[repeated] |= (
            self._costs[_encode_ngrams(symbols)[repeated]] > _UNUSUAL_REPEAT_COST
        )

        spans = np.flatnonzero(
            np.diff(token_char | gap, prepend=False, append=False)
        ).reshape(-1, 2)
        return spans[
            np.unique(np.searchsorted(spans[:, 1], np.flatnonzero(flags), side="right"))
        ]

    def _likeliest_reading(self, token: bytes) -> bytes:
        """Decode a token with Viterbi. States are n-gram contexts; paths are linked byte lists."""
        costs = self._costs.data
        paths = {0: (0.0, None)}
        for pos in range(len(token)):
            next_paths = {}
            for byte, channel_cost in _decoding_candidates(token, pos):
                for context, (cost, path) in paths.items():
                    cost += channel_cost
                    if byte is not None:
                        symbol = _BYTE_TO_SYMBOL[byte]
                        ngram = context << _SYMBOL_BITS | symbol
                        cost, path = cost + costs[ngram], (path, byte)
                        context = ngram % _NUM_CONTEXTS if symbol else 0
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = (cost, path)
            paths = next_paths
        best = min(
            paths,
            key=lambda context: paths[context][0] + costs[context << _SYMBOL_BITS],
        )
        decoded, path = bytearray(), paths[best][1]
        while path:
            path, byte = path
            decoded.append(byte)
        return bytes(decoded[::-1])


def _decoding_candidates(token: bytes, pos: int) -> list[tuple[int | None, float]]:
    """Return ``(byte, cost)`` candidates for a token position; ``None`` denotes a deletion."""
    byte = token[pos]
    letters = _HOMOGLYPHS.get(token[pos : pos + 1], b"")
    candidates = [(letter, _SWAPPED) for letter in letters]
    if byte in b"!*" and not token[pos + 1 : pos + 4].strip(b"!*"):
        candidates = [(byte, _CLOSING_MARK)]
    elif byte in _SEPARATORS:
        candidates += [(byte, _TRUE_BREAK), (None, _PULLED_APART)]
    else:
        candidates.append((byte, _MEANT_AS_IT_IS if letters else 0.0))
    if pos and byte == token[pos - 1]:
        candidates.append(
            (None, _DRAWN_OUT if pos > 1 and byte == token[pos - 2] else _DOUBLED)
        )
    return candidates
