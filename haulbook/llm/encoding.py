"""Encode texts as token ids using a ``tokenizers`` file, tokenizing each distinct word only once."""

from __future__ import annotations

import codecs
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from haulbook.llm.words import is_ascii_letter, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2

# Larger slices have fewer distinct words per byte.
ENCODING_SLICE_BYTES = 4 << 20

# Limits for the per-worker word cache. Uncached words are re-encoded in each slice.
WORD_CACHE_SIZE = 340_000
MAX_CACHED_WORD_LENGTH = 40

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_WORD_START_BYTE = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), _UNICODE_SPACE_LEAD_BYTES
)


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return ``path``, or the default file in ``$TOKENIZER_DIR``. It must be readable on executors."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def encode(
    texts: pa.Array, path: str, end_id: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated 32-bit token ids and per-text offsets, ending each text with ``end_id`` if given."""
    ids, offsets = _load_encoder(path).encode(texts)
    if end_id is None:
        return ids, offsets
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _load_encoder(path: str) -> _CachingEncoder:
    return _CachingEncoder(Tokenizer.from_file(path))


class _CachingEncoder:
    """Tokenizer wrapper that splits texts into words and caches their ids without changing the output.

    Split points are only known for plain byte-level tokenizers. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.is_byte_level = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self.byte_letters = _byte_level_alphabet()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = utf8_bytes(texts)
        split_offsets = self._cuts(texts, data, text_offsets)
        buffers = pa.py_buffer(split_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, *buffers
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self.known.get
        encoded = pa.array(
            [get_cached(word) or self._learn(word) for word in distinct_words],
            pa.binary(),
        )
        _, offset_buffer, id_buffer = encoded.take(words.indices).buffers()
        id_offsets = (
            np.frombuffer(offset_buffer, np.int32)[
                np.searchsorted(split_offsets, text_offsets)
            ]
            // 4
        )
        return np.frombuffer(
            id_buffer or b"", np.uint32, id_offsets[-1]
        ), id_offsets.astype(np.int64)

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return byte offsets that no token spans: after a word's last letter and before its leading space."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.is_byte_level:
            is_letter = is_ascii_letter(data)
            is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces] |= _IS_WORD_START_BYTE[data[spaces + 1]]
            for token in self.added:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, word: str) -> bytes:
        if (
            self.is_byte_level
            and word.removeprefix(" ").isalpha()
            and not self._has_added(word)
        ):
            byte_level_word, _ = codecs.charmap_decode(
                word.encode(), "strict", self.byte_letters
            )
            ids = [token.id for token in self.model.tokenize(byte_level_word)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        encoded = array("I", ids).tobytes()
        if len(self.known) < WORD_CACHE_SIZE and len(word) <= MAX_CACHED_WORD_LENGTH:
            self.known[word] = encoded
        return encoded

    def _has_added(self, word: str) -> bool:
        return any(map(word.__contains__, self.added))


def _byte_level_alphabet() -> str:
    """Return the byte-to-character mapping used by byte-level vocabularies, indexed by byte value."""
    alphabet = sorted(ByteLevel.alphabet())
    substitutes = (char for char in alphabet if ord(char) > 0xFF)
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    )
