"""SentencePiece encoding, using Viterbi search with prefix sharing, and decoding.

Texts are normalised with the model's own rules and split into words that start with the space marker. The distinct
words in a batch are sorted, which is equivalent to a depth-first traversal of their trie. Forward scores depend only
on the prefix, so each word reuses the scores for its longest common prefix with the previous word.

A unigram model scores a path by the sum of its pieces' log probabilities. A BPE model has merge ranks instead. Its
encoding is the only path in which every pair of adjacent pieces, encoded in isolation, yields the same pair, so such a
transition scores zero and any other negative infinity. In both cases the ids match SentencePiece's output.
"""

import re
from functools import lru_cache
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from nextcover.llm.frames import to_utf8_bytes, with_struct_fields
from nextcover.llm.word_memo import CachedWordEncoder
from nextcover.llm.workers import make_batch_udf

SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_Piece = ModelProto.SentencePiece
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    text_col: str = "text",
    ids_col: str = "ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """Add the piece ids of each text, without BOS or EOS ids. Null and empty texts produce an empty array.

    Out-of-vocabulary characters use byte fallback if the model supports it, and otherwise one unknown id per run.
    Ties between paths are broken in favour of the longer last piece. Each row is encoded independently.
    If ``decoded_col`` is set, the same pass also adds the text that :func:`decode_pieces` would return for the ids.
    """
    broadcast_model = _broadcast_model(docs.sparkSession, model_path)
    output_types = {ids_col: "array<int>"} | (
        {decoded_col: "string"} if decoded_col else {}
    )

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        codec = _load_codec(broadcast_model.value)
        ids = codec.encode_texts(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)] if decoded_col else [ids], list(output_types)
        )

    output_schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in output_types.items()
    )
    return with_struct_fields(
        docs, make_batch_udf(encode_batch, output_schema)(to_utf8_bytes(text_col))
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Add the decoded text for each array of piece ids: the normalised original, with literal space markers as spaces.

    A null or empty array decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary ids
    decode as the unknown piece, and each invalid UTF-8 byte as U+FFFD.
    """
    broadcast_model = _broadcast_model(df.sparkSession, model_path)
    decode_udf = make_batch_udf(
        lambda ids: _load_codec(broadcast_model.value).decode(ids), "string"
    )
    return df.withColumn(text_col, decode_udf(_list_or_empty(ids_col)))


def _list_or_empty(ids_col: str) -> Column:
    return F.coalesce(F.col(ids_col).try_cast("array<int>"), F.array())


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    """Validate the model file on the driver and broadcast it. Its size does not grow with the data."""
    model = Path(model_path).read_bytes()
    _load_codec(model)
    return spark.sparkContext.broadcast(model)


class SentencePieceCodec(CachedWordEncoder):
    """Codec for unigram and BPE models whose pieces do not span words. Unsupported models raise ``ValueError``."""

    def __init__(self, model: bytes):
        super().__init__()
        proto = ModelProto.FromString(model)
        _check_supported(proto)
        normal_pieces = {
            piece_id: piece
            for piece_id, piece in enumerate(proto.pieces)
            if piece.type == _Piece.NORMAL
        }
        self._processor = SentencePieceProcessor(model_proto=model)
        self._is_bpe = proto.trainer_spec.model_type == TrainerSpec.BPE
        self._numbers = {
            piece.piece: piece_id for piece_id, piece in normal_pieces.items()
        }
        self._scores = {piece.piece: piece.score for piece in normal_pieces.values()}
        self._endings = {
            piece[start:] for piece in self._scores for start in range(len(piece))
        }
        self._unknown = self._processor.unk_id()
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        byte_pieces = (
            [f"<0x{value:02X}>" for value in range(256)]
            if proto.trainer_spec.byte_fallback
            else []
        )
        self._byte_numbers = [
            self._processor.piece_to_id(piece) for piece in byte_pieces
        ]
        # With byte fallback, a word can also be split before a newline or punctuation mark if no piece spans the split.
        self._never_joined = np.full((256, 256), bool(byte_pieces))
        for piece_bytes in map(str.encode, self._scores):
            self._never_joined[list(piece_bytes[:-1]), list(piece_bytes[1:])] = False
        self._surfaces = pa.array(
            [_get_surface_bytes(piece, proto.trainer_spec) for piece in proto.pieces],
            pa.binary(),
        )
        self._prefix = SPACE_MARKER if proto.normalizer_spec.add_dummy_prefix else ""
        self._stays_apart = lru_cache(1 << 17)(self._stays_apart)

    def encode_texts(self, texts: list[bytes]) -> pa.ListArray:
        """Normalise each text and encode it as piece ids."""
        return self.encode(
            [
                self._processor.normalize(text.decode(errors="replace")).encode()
                for text in texts
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of piece ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
                flat_ids,
                self._unknown,
            )
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                pc.subtract(ids.offsets, ids.offsets[0]), surfaces
            ),
            b"",
        )
        texts = (
            _ESCAPED_BYTE_PATTERN.sub("�", text.decode(errors="surrogateescape"))
            for text in joined.to_pylist()
        )
        return pa.array(
            [
                text.removeprefix(self._prefix).replace(SPACE_MARKER, " ")
                for text in texts
            ],
            pa.string(),
        )

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        first, second, third = SPACE_MARKER.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        starts = marker_offsets[
            np.diff(marker_offsets, prepend=-1) != len(SPACE_MARKER.encode())
        ]
        punct_offsets = np.flatnonzero(data[1:] < ord("0")) + 1
        return np.concatenate(
            [
                starts,
                punct_offsets[
                    self._never_joined[data[punct_offsets - 1], data[punct_offsets]]
                ],
            ]
        )

    def encode_words(self, words: list[str]) -> list[list[int]]:
        ids_by_word, prev_word = {}, ""
        # One entry per prefix of the current word, shortest first: the best path's score and its last piece.
        forward = [(0.0, "")]
        for word in sorted(words):
            del forward[_common_prefix_length(prev_word, word) + 1 :]
            for end in range(len(forward), len(word) + 1):
                forward.append(self._best_step(word, end, forward))
            ids_by_word[word], prev_word = self._trace_back(forward), word
        return [ids_by_word[word] for word in words]

    def _best_step(
        self, word: str, end: int, forward: list[tuple[float, str]]
    ) -> tuple[float, str]:
        min_start = end - 1
        while min_start and word[min_start - 1 : end] in self._endings:
            min_start -= 1
        best = (-inf, "")
        for start in range(min_start, end):
            piece = word[start:end]
            if piece not in self._scores and start < end - 1:
                continue
            score, prev_piece = forward[start]
            if self._is_bpe:
                if self._stays_apart(prev_piece, piece):
                    return score, piece
            elif (score := score + self._scores.get(piece, self._unknown_score)) > best[
                0
            ]:
                best = (score, piece)
        return best

    def _stays_apart(self, prev_piece: str, piece: str) -> bool:
        """Return whether BPE on the concatenated pieces (best merge first, leftmost on ties) yields the same pieces."""
        symbols = list(prev_piece + piece)
        while merge_scores := [
            self._scores.get(left + right, -inf)
            for left, right in zip(symbols, symbols[1:])
        ]:
            if (best_score := max(merge_scores)) == -inf:
                break
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([prev_piece, piece] if prev_piece else [piece])

    def _trace_back(self, forward: list[tuple[float, str]]) -> list[int]:
        ids, end = [], len(forward) - 1
        while end:
            piece = forward[end][1]
            end -= len(piece)
            if piece in self._numbers:
                ids.append(self._numbers[piece])
            elif self._byte_numbers:
                ids.extend(
                    self._byte_numbers[value] for value in reversed(piece.encode())
                )
            elif ids[-1:] != [self._unknown]:
                ids.append(self._unknown)
        return ids[::-1]


@lru_cache(maxsize=2)
def _load_codec(model: bytes) -> SentencePieceCodec:
    return SentencePieceCodec(model)


def _check_supported(proto: ModelProto) -> None:
    if proto.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if any(
        piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in proto.pieces
    ):
        raise ValueError("models with user-defined or unused pieces are not supported")
    if any(
        SPACE_MARKER in piece.piece.lstrip(SPACE_MARKER)
        for piece in proto.pieces
        if piece.type == _Piece.NORMAL
    ):
        raise ValueError("models whose pieces span words are not supported")


def _get_surface_bytes(piece: ModelProto.SentencePiece, spec: TrainerSpec) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    return (
        {_Piece.CONTROL: "", _Piece.UNKNOWN: spec.unk_surface}
        .get(piece.type, piece.piece)
        .encode()
    )


def _common_prefix_length(first: str, second: str) -> int:
    length = 0
    for left, right in zip(first, second):
        if left != right:
            break
        length += 1
    return length
