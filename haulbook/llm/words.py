"""Vectorized tokenization and word hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulbook.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    segment_sums,
)

_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``data``. Text ``n`` contains words ``bounds[n]:bounds[n + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = (
            pack_uint64(self.data, self.starts, self.sizes)
            + self.sizes.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(self.sizes > 8)
        block_counts = (self.sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, block_counts)
        offsets = 8 * concat_ranges(1, block_counts)
        tail_blocks = pack_uint64(
            self.data, self.starts[word_idx] + offsets, self.sizes[word_idx] - offsets
        )
        hashes[long_words] += segment_sums(
            mix64(tail_blocks + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(block_counts),
        )
        return mix64(hashes)


def pack_uint64(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Pack up to 8 bytes from each start into a uint64. ``data`` must end in 8 padding bytes."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return windows[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes in A-Z or a-z."""
    return (data | 32) - ord("a") < 26


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return split_cased_words(pc.ascii_lower(texts))


def split_cased_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace, preserving case."""
    data, text_starts = _concat_with_padding(texts)
    return _words_from_mask(
        data, text_starts, (data != ord(" ")) & (data - ord("\t") > 4)
    )


def split_letter_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them into runs of Unicode letters and combining marks."""
    data, text_starts = _concat_with_padding(pc.utf8_lower(texts))
    word_mask = is_ascii_letter(data)
    multibyte_starts = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[multibyte_starts] >= 0xE0) + (data[multibyte_starts] >= 0xF0)
    characters = pa.array(
        pack_uint64(data, multibyte_starts, sizes)
    ).dictionary_encode()
    is_letter = np.array(
        [_is_letter(char) for char in characters.dictionary.to_pylist()], bool
    )
    letter_mask = is_letter[characters.indices.to_numpy()]
    word_mask[concat_ranges(multibyte_starts[letter_mask], sizes[letter_mask])] = True
    return _words_from_mask(data, text_starts, word_mask)


def _is_letter(packed_char: int) -> bool:
    return (
        unicodedata.category(packed_char.to_bytes(4, "little").decode()[0])[0] in "LM"
    )


def _concat_with_padding(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, with a space before each and eight after the last."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = utf8_bytes(pc.binary_join_element_wise(empty, texts, space))
    return np.pad(data, (0, 8), constant_values=ord(" ")), offsets + 1


def _words_from_mask(
    data: np.ndarray, text_starts: np.ndarray, word_mask: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    return Words(
        data, text_starts[:-1], starts, sizes, np.searchsorted(starts, text_starts)
    )
