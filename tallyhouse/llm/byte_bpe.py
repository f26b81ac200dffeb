"""Byte-level BPE encoding with the tokenizers library, memoized per distinct word."""

from array import array
from codecs import charmap_decode
from collections.abc import Sequence

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.workers import MEMO_ENTRIES, MemoCache

# Byte classes. Bytes above 127 are unknown, since they may be part of a multi-byte whitespace character.
_UNKNOWN, _ALPHANUMERIC, _MARK, _SPACE, _BREAK = range(5)


def _classify_byte(byte: int) -> int:
    if 32 < byte < 127:
        return _ALPHANUMERIC if chr(byte).isalnum() else _MARK
    return {32: _SPACE, 10: _BREAK}.get(byte, _UNKNOWN)


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))
# Whether a lead byte guarantees a non-whitespace character. The four excluded bytes can start Unicode whitespace.
_IS_VISIBLE_BYTE = bytes(
    byte > 32 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)
# A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class Encoder:
    """Encodes UTF-8 as packed token IDs. Special tokens in the input are treated as plain text, and none are added."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._merge = tokenizer.model.tokenize
        self.vocabulary_size = tokenizer.get_vocab_size()
        self.typecode = "H" if self.vocabulary_size <= 1 << 16 else "I"
        pre_tokenizer = tokenizer.pre_tokenizer
        is_standard = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        all_special = all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        can_cache_words = is_standard and all_special and tokenizer.normalizer is None
        self._words = (
            MemoCache(self._encode_word, 2 * MEMO_ENTRIES) if can_cache_words else None
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each text, using the word cache if the tokenizer's configuration allows, otherwise in one call."""
        return (
            list(map(self._encode, texts))
            if self._words is None
            else self._words.join_cut(texts, _sure_cuts)
        )

    def _encode_word(self, word: bytes) -> bytes:
        # The pre-tokenizer never splits an alphabetic word, so BPE merges can be applied to it directly.
        if not word.decode(errors="replace").removeprefix(" ").isalpha():
            return self._encode(word)
        tokens = self._merge(charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0])
        return array(self.typecode, [token.id for token in tokens]).tobytes()

    def _encode(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return array(self.typecode, encoding.ids).tobytes()


def _sure_cuts(text: bytes) -> np.ndarray:
    """Return offsets where the byte-level regex splits regardless of context and needs no further lookahead."""
    classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
    is_visible = np.frombuffer(text.translate(_IS_VISIBLE_BYTE), bool)
    is_boundary = np.zeros(len(text), bool)
    is_boundary[:-1] = (classes[:-1] == _SPACE) & is_visible[1:]
    is_boundary[1:] |= (classes[:-1] == _ALPHANUMERIC) & (classes[1:] > _ALPHANUMERIC)
    is_boundary[2:] |= (
        (classes[:-2] == _MARK) & (classes[1:-1] == _BREAK) & is_visible[2:]
    )
    return np.flatnonzero(is_boundary)
