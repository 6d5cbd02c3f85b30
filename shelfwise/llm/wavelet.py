"""A wavelet matrix over token ids (Claude, Navarro and Ordóñez, "The wavelet matrix", 2015).

Plane 0 holds the most significant bit of every token's code. The tokens are then stably sorted by
that bit, plane 1 holds their next bit in the new order, and so on. Rank on a plane maps a position
to the next plane and select maps it back, so a query takes one step per plane without decoding the
sequence.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from shelfwise.llm.tokenizer import TOKEN_ID_DTYPE

_WORD_DTYPE = np.dtype("<u8")
_BLOCK_BITS = 512
_LOW_BIT_MASKS = np.array([(1 << n) - 1 for n in range(65)], _WORD_DTYPE)


class BitPlane:
    """A little-endian bit vector with a cumulative popcount every 512 bits for rank and select."""

    def __init__(self, packed: bytes | np.ndarray):
        self.packed = np.frombuffer(packed, np.uint8)

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self.packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            (offset[:, None] - np.arange(0, _BLOCK_BITS, 64)).clip(0, 64)
        ]
        ones = self._ones_before[block] + _popcount(self._blocks[block] & masks)
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int | np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        ones = self._ones_before
        zeros = np.arange(len(ones)) * _BLOCK_BITS - ones
        block = (
            np.where(
                bit, *(counts.searchsorted(ranks, "right") for counts in (ones, zeros))
            )
            - 1
        )
        words = np.where(
            np.reshape(bit, (-1, 1)), self._blocks[block], ~self._blocks[block]
        )
        word, words, ranks = _locate_rank(
            words, ranks - np.where(bit, ones[block], zeros[block])
        )
        byte, bytes_, ranks = _locate_rank(words.view(np.uint8), ranks)
        offset, _, _ = _locate_rank(
            np.unpackbits(bytes_, axis=1, bitorder="little"), ranks
        )
        return block * _BLOCK_BITS + word * 64 + byte * 8 + offset

    @property
    def _blocks(self) -> np.ndarray:
        return self.packed.view(_WORD_DTYPE).reshape(-1, _BLOCK_BITS // 64)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.append(0, _popcount(self._blocks).cumsum())


class WaveletMatrix:
    """A sequence of token ids stored in the fewest bit planes that can encode its alphabet.

    A token's code is its index in ``alphabet``, which is sorted by descending frequency. The upper
    planes are therefore nearly all zeros and compress well.
    """

    def __init__(
        self, length: int, alphabet: np.ndarray, planes: Sequence[bytes | np.ndarray]
    ):
        self.length, self.alphabet = length, alphabet
        self.planes = [BitPlane(packed) for packed in planes]

    @classmethod
    def build(cls, tokens: np.ndarray) -> "WaveletMatrix":
        """Build the matrix from a non-empty token sequence."""
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype(TOKEN_ID_DTYPE)
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet) - 1))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = token_to_code[tokens], []
        # Allocate one block beyond the full ones so the end position needs no special case.
        n_bytes = (len(tokens) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        for shift in reversed(range((len(alphabet) - 1).bit_length())):
            is_one = codes & (1 << shift) != 0
            planes.append(
                np.packbits(is_one, bitorder="little").tobytes().ljust(n_bytes, b"\0")
            )
            codes = np.concatenate(
                [codes.take(np.flatnonzero(mask)) for mask in (~is_one, is_one)]
            )
        return cls(len(tokens), alphabet, planes)

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts, starting from the last plane."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            is_one = np.unpackbits(
                plane.packed, count=self.length, bitorder="little"
            ).view(bool)
            zero_positions = np.flatnonzero(~is_one)
            sorted_codes = codes.copy()
            codes[zero_positions] = sorted_codes[: len(zero_positions)]
            codes[np.flatnonzero(is_one)] = sorted_codes[len(zero_positions) :] | (
                1 << shift
            )
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits(positions)
            codes = 2 * codes + bits
            positions = self._down(plane, bits, positions)
        return self.alphabet[codes]

    def rank(self, tokens: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count occurrences before each position, for a single token or one token per position."""
        codes = self._codes(tokens)
        counts = self._to_bottom(codes, positions) - self._to_bottom(
            codes, np.zeros_like(codes)
        )
        return np.where(self.alphabet[codes] == tokens, counts, 0)

    def select(self, tokens: int | np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the position for each zero-based rank, for a single token or one token per rank."""
        codes = self._codes(tokens)
        positions = self._to_bottom(codes, np.zeros_like(codes)) + ranks
        for plane, bits in reversed(self._path(codes)):
            positions = plane.select(bits, positions - bits * self._n_zeros(plane))
        return positions

    def _codes(self, tokens: int | np.ndarray) -> np.ndarray:
        """Look up each token's code. A token outside the alphabet gets another token's code."""
        order = self.alphabet.argsort()
        return order.take(
            self.alphabet[order].searchsorted(np.atleast_1d(tokens)), mode="clip"
        )

    def _to_bottom(self, codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for plane, bits in self._path(codes):
            positions = self._down(plane, bits, positions)
        return positions

    def _down(
        self, plane: BitPlane, bit: int | np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return plane.rank(bit, positions) + bit * self._n_zeros(plane)

    def _n_zeros(self, plane: BitPlane) -> np.ndarray:
        return plane.rank(0, np.array([self.length]))

    def _path(self, codes: np.ndarray) -> list[tuple[BitPlane, np.ndarray]]:
        return [
            (plane, codes >> shift & 1) for shift, plane in enumerate(self.planes[::-1])
        ][::-1]


def _locate_rank(
    chunks: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each row's set bit of the given rank; return (chunk index, chunk, rank within chunk)."""
    counts = np.bitwise_count(chunks)
    is_before = counts.cumsum(axis=1, dtype=np.int64) <= ranks[:, None]
    index = is_before.sum(axis=1)
    ones_before = (counts * is_before).sum(axis=1, dtype=np.int64)
    return (
        index,
        np.take_along_axis(chunks, index[:, None], axis=1),
        ranks - ones_before,
    )


def _popcount(blocks: np.ndarray) -> np.ndarray:
    return np.bitwise_count(blocks).sum(axis=1, dtype=np.int64)
