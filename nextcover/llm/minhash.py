"""MinHash LSH over character shingles, and detection of band buckets shared by multiple lines."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

PACKED_ENTRIES_SCHEMA = "shard long, entries binary"
ENTRIES_PER_SHARD = 250_000

_MEMBERS_SCHEMA = "bucket long, line long, leader long, is_pair boolean"
_CHARS_PER_BATCH = 1 << 17
_VECTOR_LANES = 16
_SMALL_PAIR_COUNT = 16
_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class MinHashLSH:
    """MinHash locality-sensitive hashing for near-duplicate lines.

    Two lines are similar if the Jaccard similarity of their ``shingle_chars``-character shingles is at least
    ``threshold``. Each band has ``rows`` hashes, and the number of bands is chosen so that a pair exactly at the
    threshold collides in some band with probability ``recall``. The false negative rate is far lower for more similar
    pairs: with the defaults, under one in a million at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    rows: int = 7
    recall: float = 0.995

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_chars >= 1
            and self.rows >= 1
        ):
            raise ValueError(f"impossible settings: {self}")

    @property
    def bands(self) -> int:
        """The number of bands."""
        return (
            ceil(log(1 - self.recall) / log(1 - self.threshold**self.rows))
            if self.threshold < 1
            else 1
        )

    def shingles(self, line: bytes) -> np.ndarray:
        """Return a line's distinct shingles as sorted 64-bit hashes. Short lines are padded to one shingle."""
        text = line.decode(errors="replace").ljust(self.shingle_chars, "\n")
        hashes = np.correlate(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), self._place_values
        )
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sets of :meth:`shingles` meets the threshold."""
        if min(len(left), len(right)) / max(len(left), len(right)) < self.threshold:
            return False
        merged = np.concatenate([left, right])
        merged.sort(kind="stable")
        n_shared = np.count_nonzero(merged[1:] == merged[:-1])
        return n_shared / (len(merged) - n_shared) >= self.threshold

    def alike_pairs(
        self, left_sets: list[np.ndarray], right_sets: list[np.ndarray]
    ) -> list[list[int]]:
        """Return the ``[left, right]`` index pairs of all similar sets of :meth:`shingles`.

        Each side is encoded as a binary matrix over the shingles common to both sides. The matrix product gives the
        intersection size of every pair.
        """
        if len(left_sets) * len(right_sets) <= _SMALL_PAIR_COUNT:
            pairs = product(range(len(left_sets)), range(len(right_sets)))
            return [
                [i, j] for i, j in pairs if self.are_alike(left_sets[i], right_sets[j])
            ]
        sizes = np.array([len(shingles) for shingles in left_sets + right_sets])
        n_left = len(left_sets)
        encoded = pa.array(np.concatenate(left_sets + right_sets)).dictionary_encode()
        shingle_ids = encoded.indices.to_numpy().astype(np.intp)
        set_ids = np.arange(len(sizes)).repeat(sizes)
        sides = np.split(shingle_ids, [sizes[:n_left].sum()])
        is_common = np.logical_and(
            *(np.bincount(side, minlength=len(encoded.dictionary)) for side in sides)
        )
        columns = np.where(is_common, np.cumsum(is_common) - 1, -1)[shingle_ids]
        n_columns = is_common.sum()
        n_shared = np.zeros((len(left_sets), len(right_sets)))
        for start in range(0, n_columns, _SHINGLES_PER_BATCH):
            indicators = np.zeros(
                (len(sizes), min(_SHINGLES_PER_BATCH, n_columns - start)), np.float32
            )
            in_batch = (start <= columns) & (columns < start + _SHINGLES_PER_BATCH)
            indicators[set_ids[in_batch], columns[in_batch] - start] = 1
            n_shared += indicators[:n_left] @ indicators[n_left:].T
        return np.argwhere(
            n_shared / (sizes[:n_left, None] + sizes[n_left:] - n_shared)
            >= self.threshold
        ).tolist()

    def band_keys(self, lines: list[str]) -> np.ndarray:
        """Return one 64-bit key per line and band.

        Lines of similar length are hashed together, in batches sized to fit the CPU cache.
        """
        keys = np.empty((len(lines), self.bands), np.uint64)
        lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        order = np.argsort(lengths)
        batch_ids = np.cumsum(lengths[order] + _VECTOR_LANES) // _CHARS_PER_BATCH
        for start, stop in pairwise(
            np.flatnonzero(np.diff(batch_ids, prepend=-1, append=-1))
        ):
            batch_indices = order[start:stop]
            signatures = self._signatures([lines[i] for i in batch_indices.tolist()])
            keys[batch_indices] = np.einsum(
                "brl,br->lb", signatures + np.uint64(1), self._odd_numbers
            )
        return keys

    @cached_property
    def _place_values(self) -> np.ndarray:
        return np.array(
            [
                xxh3_64_intdigest(b"place", seed) | 1
                for seed in range(self.shingle_chars)
            ],
            np.uint64,
        )

    @cached_property
    def _odd_numbers(self) -> np.ndarray:
        multipliers = [
            xxh3_64_intdigest(b"permutation", seed) | 1
            for seed in range(self.bands * self.rows)
        ]
        return np.array(multipliers, np.uint64).reshape(self.bands, self.rows)

    def _signatures(self, lines: list[str]) -> np.ndarray:
        """Return the MinHash signatures, indexed by band, row and line.

        Even bands permute the 32-bit shingle hashes, and odd bands reuse that permutation in reverse order. With fewer
        bits, all very long lines would have the same signature.
        """
        permuted, starts = self._shingle_hashes(lines)
        signatures = np.empty((self.bands, self.rows, len(lines)), np.uint32)
        for row, multipliers in enumerate(self._odd_numbers.T):
            for band, multiplier in enumerate(multipliers.astype(np.uint32)):
                if band % 2:
                    np.maximum.reduceat(permuted, starts, out=signatures[band, row])
                else:
                    permuted *= multiplier
                    np.minimum.reduceat(permuted, starts, out=signatures[band, row])
        return signatures

    def _shingle_hashes(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit shingle hashes of all lines, and each line's start offset.

        Each line is padded to one hash plus a whole number of SIMD vectors, the size at which NumPy's min reduction is
        fastest. The padding repeats the line's first hash, so it does not affect the minimum.
        """
        shingle_size = self.shingle_chars
        lengths = np.fromiter(map(len, lines), np.int64, len(lines)).clip(shingle_size)
        widths = lengths + (1 - lengths) % _VECTOR_LANES
        n_shingles = lengths - shingle_size + 1
        padded = [
            line.ljust(width, "\n")
            for line, width in zip(lines, widths.tolist(), strict=True)
        ]
        code_points = np.frombuffer(
            "".join([*padded, "\n" * shingle_size]).encode("utf-32-le"), "<u4"
        )
        hashes = np.zeros(len(code_points) - shingle_size, np.uint32)
        for shift in range(shingle_size):
            hashes += code_points[shift : shift - shingle_size]
            hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        starts = np.cumsum(widths) - widths
        is_padding = np.tile([False, True], len(lines)).repeat(
            np.column_stack([n_shingles, widths - n_shingles]).ravel()
        )
        hashes[is_padding] = hashes[starts].repeat(widths - n_shingles)
        return hashes, starts


def pack_entries(keys: np.ndarray, line_ids: np.ndarray, shards: int) -> pa.RecordBatch:
    """Pack the band keys of a batch of distinct lines into ``PACKED_ENTRIES_SCHEMA`` rows, one per shard.

    Nearly all buckets are singletons, so keys are shuffled as packed arrays and expanded to rows only on a collision.
    A batch sends at most five entries per key to that key's shard.
    """
    order = np.argsort(keys.view(np.int64), axis=None)
    keys, line_ids = (
        keys.view(np.int64).ravel()[order],
        line_ids[order // keys.shape[1]],
    )
    shard = ((keys >> 32) + (1 << 31)) * shards >> 32
    # Salt hot keys (six or more entries). Three entries stay in the key's shard and the rest move together, so both
    # groups are still recognized as a bucket of more than two lines.
    hot_key_indices = np.flatnonzero(keys[5:] == keys[:-5])
    overflow = np.unique(hot_key_indices[:, None] + np.arange(3, 6))
    shard[overflow] = (
        shard[overflow] + xxh3_64_intdigest(line_ids[overflow].tobytes()) % shards
    ) % shards
    order = np.argsort(shard, kind="stable")
    entries = np.stack([keys[order], line_ids[order]], axis=1)
    shard = shard[order]
    boundaries = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
    offsets = (boundaries * 2 * entries.itemsize).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(entries)],
    )
    return pa.record_batch({"shard": shard[boundaries[:-1]], "entries": packed})


def find_shared_buckets(packed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return a (``bucket``, ``line``) row for each member of a multi-line bucket in :func:`pack_entries` output.

    Two near-duplicates collide in many bands, so a two-line bucket is keyed by its line ids and appears only once.
    ``extra_cols`` may include ``is_pair``, which flags those buckets, and ``leader``, the bucket's smallest line id
    within the same shard.
    """
    collisions = packed.groupBy("shard").applyInArrow(
        _find_shard_collisions, _MEMBERS_SCHEMA
    )
    return collisions.select("bucket", "line", *extra_cols).distinct()


def _find_shard_collisions(shard: pa.Table) -> pa.Table:
    entries = np.frombuffer(b"".join(shard["entries"].to_pylist()), np.int64).reshape(
        -1, 2
    )
    keys, line_ids = entries.take(np.argsort(entries[:, 0]), axis=0).T
    # A line appears once per batch that contains it. In a shared bucket, at least one copy is adjacent to another line.
    collisions = np.flatnonzero(
        (keys[1:] == keys[:-1]) & (line_ids[1:] != line_ids[:-1])
    )
    indices = np.concatenate([collisions, collisions + 1])
    indices = indices[np.lexsort([line_ids[indices], keys[indices]])]
    duplicates = np.flatnonzero(
        (np.diff(keys[indices]) == 0) & (np.diff(line_ids[indices]) == 0)
    )
    buckets = np.delete(keys[indices], duplicates)
    members = np.delete(line_ids[indices], duplicates)
    _, bucket_starts, sizes = np.unique(buckets, return_index=True, return_counts=True)
    pair_starts = bucket_starts[sizes == 2]
    buckets[pair_starts] = buckets[pair_starts + 1] = (
        members[pair_starts] ^ members[pair_starts + 1]
    )
    extra_cols = {
        "leader": members[bucket_starts].repeat(sizes),
        "is_pair": (sizes == 2).repeat(sizes),
    }
    return pa.table({"bucket": buckets, "line": members} | extra_cols)
