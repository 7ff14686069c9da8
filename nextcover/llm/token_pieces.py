"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nextcover.llm.frames import to_utf8_bytes
from nextcover.llm.word_memo import CachedWordEncoder
from nextcover.llm.workers import iter_bounded_slices
from nextcover.runtime import distribute_package

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
TOKEN_DTYPE = np.dtype("<u4")

_LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ž]+")
_SPECIAL_TOKEN_PATTERN = re.compile(r"<[^\s.,]+>")
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
# Leading bytes that cannot start Unicode whitespace or an added special token.
_IS_WORD_START = ~np.isin(
    np.arange(256), [*range(0x21), ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_BYTE_TO_CODEPOINT = {
    value: 0x100 + index
    for index, value in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start`` in the document, ``length`` and ``ids``.

    Each document is encoded with a ``tokenizers`` file, without special tokens, and ``end_id`` is appended; a null or
    empty text yields only ``end_id``. Documents longer than ``capacity`` tokens are split into full pieces, except that
    the first may be shorter. ``ids`` holds little-endian uint32 values. Every input row produces its own pieces,
    including duplicates and rows with a null id. Other columns are dropped.
    """
    distribute_package()
    # Safe to broadcast: the size of the tokenizer file does not depend on the data.
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts in iter_bounded_slices(*batch.columns):
                yield _build_piece_batch(
                    doc_ids,
                    _load_encoder(definition.value).encode(texts.to_pylist()),
                    capacity,
                    end_id,
                )

    return (
        docs.select(F.col(id_col).cast("long"), to_utf8_bytes(text_col))
        .toDF("doc_id", "text")
        .mapInArrow(tokenize_batches, PIECES_SCHEMA)
    )


class TokenEncoder(CachedWordEncoder):
    """Encoder for any ``tokenizers`` definition.

    Splitting into words is only known to be safe for plain byte-level tokenizers; all others receive whole texts.
    """

    def __init__(self, definition: bytes):
        super().__init__()
        self._tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._model = tokenizer.model
        self._is_plain = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
            and all(
                _SPECIAL_TOKEN_PATTERN.fullmatch(token.content)
                and not (token.lstrip or token.rstrip)
                for token in added_tokens
            )
        )

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which the text can be split safely.

        Splits fall before the last space or newline preceding a word, after that newline, and between a letter and a
        period or comma.
        """
        if not self._is_plain:
            return np.array([], np.int64)
        positions = np.flatnonzero(data[:-1] <= ord("."))
        chars = data[positions]
        precedes_word = _IS_WORD_START[data[positions + 1]]
        spaces, newlines = (
            positions[(chars == ord(char)) & precedes_word] for char in " \n"
        )
        punctuation = positions[(chars == ord(".")) | (chars == ord(","))]
        return np.concatenate(
            [
                spaces,
                newlines,
                newlines + 1,
                punctuation[_IS_LETTER[data[punctuation - 1]]],
            ]
        )

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return list(map(self._encode_word, words))

    def _encode_word(self, word: str) -> list[int]:
        if self._is_plain and _LATIN_WORD_PATTERN.fullmatch(word):
            # Fast path: the pre-tokenizer would not split this word, and calling the model directly is 3x as fast.
            return [
                token.id
                for token in self._model.tokenize(
                    word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                )
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def _load_encoder(definition: bytes) -> TokenEncoder:
    return TokenEncoder(definition)


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(
        token_ids.values.to_numpy().astype(TOKEN_DTYPE), offsets[1:], end_id
    )
    n_full_pieces, remainder = np.divmod(np.diff(offsets), capacity)
    doc_index = np.repeat(np.arange(len(token_ids)), n_full_pieces + 1)
    piece_index = np.arange(len(doc_index)) - np.searchsorted(doc_index, doc_index)
    end = remainder[doc_index] + 1 + piece_index * capacity
    length = np.minimum(end, capacity)
    byte_offsets = (np.append(0, np.cumsum(length)) * TOKEN_DTYPE.itemsize).astype(
        np.int32
    )
    packed_ids = pa.Array.from_buffers(
        pa.binary(),
        len(doc_index),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens)],
    )
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        end - length,
        length,
        packed_ids,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])
