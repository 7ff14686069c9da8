"""Word-level caching for tokenizers that never merge across word boundaries, so each distinct word is encoded once."""

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS_TYPE = pa.list_(pa.int32())
MEMO_BYTES = 32 << 20


class CachedWordEncoder(ABC):
    """Encoder that caches the token ids of previously seen words, keeping at most ``MEMO_BYTES`` between batches."""

    def __init__(self):
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    @abstractmethod
    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the UTF-8 byte offsets at which a text can be split without changing its token ids."""

    @abstractmethod
    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Return the token ids for each of the given distinct words."""

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids for each text."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self.word_starts(np.frombuffer(data, np.uint8))] = True
        # A boundary before a text's last byte may depend on lookahead into the next text. Omitting one is always safe.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        token_ids = self._look_up(words)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(np.searchsorted(word_offsets, text_offsets)),
            token_ids.values,
        )

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        # Build the hash table on the batch's distinct words and probe it with the larger cache, to keep it small.
        batch_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = pa.array(
            self.encode_words(
                [word.decode(errors="replace") for word in new_words.to_numpy(False)]
            ),
            TOKEN_IDS_TYPE,
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        token_ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        while self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return token_ids
