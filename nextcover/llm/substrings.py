"""Substring deduplication: remove passages that occur in an earlier document, using seed-and-extend matching.

A *window* is ``min_words`` consecutive words. Winnowing assigns each window an *anchor*: its shorter word n-gram with
the smallest hash. Identical windows have the same anchor and adjacent windows usually share one, so a few anchors
represent all windows. A *seed* pairs an occurrence of an anchor with its earliest occurrence, and is extended word by
word in both directions. An anchor in a billion documents therefore produces a billion seeds rather than all pairs.

Two documents can share a window that is missing from the anchor's earliest document. To handle this, unmatched windows
with a shared anchor become full-width anchors for a second seed-and-extend pass. The earliest copy of any duplicate
window is among them unless it was the source of the first-pass seed, so the result is exact.
"""

from collections.abc import Iterable
from functools import cache, partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from nextcover.llm.frames import (
    Stage,
    enrich_with_lookup,
    document_key,
    to_utf8_bytes,
    workspace,
)
from nextcover.llm.workers import make_row_udf
from nextcover.operators.skew import disable_broadcast
from nextcover.runtime import materialize

BLOCK_WORDS = 64
"""Words per source block. Fetching blocks avoids copying an entire long source document for each match."""

Span = tuple[int, int]

_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"
_ANCHORS_SCHEMA = "struct<hash: array<long>, at: array<int>>"
_WINDOWS_PER_BATCH = 1 << 16
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove from each text every window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input; those within a document, or between rows with the same id, are kept. Adds ``n_words`` (the input word count),
    ``n_removed`` and ``removed_spans``: the maximal spans of removed words, from ``start`` to ``stop`` (exclusive).

    Each span is removed with its trailing whitespace, and the rest of the text is unchanged. No rows are dropped: a
    fully duplicated text becomes blank, and a null text stays null.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    key = document_key(id_col, text_col)
    duplicate_spans = _find_duplicate_spans(
        docs.select(key.alias("doc"), to_utf8_bytes(text_col).alias("text")), min_words
    )
    remove_spans_udf = make_row_udf(
        _remove_spans,
        f"`{text_col}` string, n_words long, n_removed long, removed_spans {_SPANS_SCHEMA}",
    )
    return enrich_with_lookup(
        docs,
        key,
        duplicate_spans,
        lambda match: remove_spans_udf(F.col(text_col).cast("binary"), match["spans"]),
    )


def _find_duplicate_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the duplicate ``spans`` of each ``doc`` that has any. Spans may overlap."""
    width = max(1, 2 * min_words // 5)
    winnow_udf = make_row_udf(
        partial(_winnow, width=width, min_words=min_words), _ANCHORS_SCHEMA
    )
    extend_anchors_udf = make_row_udf(
        partial(_extend_anchors, width=width, min_words=min_words),
        f"spans {_SPANS_SCHEMA}, anchors {_ANCHORS_SCHEMA}",
    )
    extend_seeds_udf = make_row_udf(
        lambda text, *seed_args: _extend_seeds(text.split(), *seed_args, min_words),
        _SPANS_SCHEMA,
    )
    with workspace(texts.sparkSession) as stage:
        # Use a compact surrogate key, since it is repeated in every anchor and seed.
        numbered = texts.withColumn("number", F.monotonically_increasing_id())
        doc_anchors = stage(
            numbered.select("doc", "number", winnow_udf("text").alias("anchors"))
        )
        seeds = _find_seed_matches(doc_anchors, stage)
        candidate_ids = seeds.selectExpr(
            "explode(array(number, source)) AS number"
        ).distinct()
        candidate_keys = doc_anchors.select("doc", "number").join(
            disable_broadcast(candidate_ids), "number"
        )
        candidate_texts = stage(
            texts.dropDuplicates(["doc"]).join(disable_broadcast(candidate_keys), "doc")
        )

        seeded = _with_source_blocks(
            candidate_texts, seeds, min_words - width, min_words, stage
        )
        first_pass = stage(
            seeded.withColumn(
                "found", extend_anchors_udf("text", "seeds", "blocks")
            ).select("doc", "number", "found.*")
        )
        seeded = _with_source_blocks(
            candidate_texts, _find_seed_matches(first_pass, stage), 0, min_words, stage
        )
        second_pass = seeded.select(
            "doc", extend_seeds_udf("text", "seeds", "blocks").alias("spans")
        )
        spans = (
            first_pass.select("doc", "spans")
            .unionByName(second_pass)
            .select("doc", F.explode("spans").alias("span"))
        )
        return materialize(
            spans.groupBy("doc").agg(F.collect_set("span").alias("spans"))
        )


def _find_seed_matches(doc_anchors: DataFrame, stage: Stage) -> DataFrame:
    """For each anchor shared across documents, join its other occurrences to the earliest one, the ``source``.

    The earliest occurrence is found by partial aggregation, and adaptive query execution handles skew from hot anchors.
    """
    anchors = doc_anchors.selectExpr(
        "doc.id", "number", "inline(arrays_zip(anchors.hash, anchors.at)) AS (hash, at)"
    )
    anchor_bounds = anchors.groupBy("hash").agg(
        F.expr("min(struct(id, number, at)) AS first"), F.expr("max(id) AS last_id")
    )
    joined = anchors.join(
        disable_broadcast(
            stage(anchor_bounds.filter("first.id < last_id").drop("last_id"))
        ),
        "hash",
    )
    duplicates = joined.filter("number != first.number OR at != first.at")
    return stage(
        duplicates.selectExpr(
            "number",
            "at",
            "first.number source",
            "first.at source_at",
            "first.id < id is_later",
        )
    )


def _with_source_blocks(
    texts: DataFrame,
    seeds: DataFrame,
    words_before: int,
    words_after: int,
    stage: Stage,
) -> DataFrame:
    """Join texts to their ``seeds`` and to the ``blocks`` of earlier documents around each seed's source position."""
    first_word_sql = f"greatest(source_at - {words_before}, 0)"
    last_word_sql = f"(source_at + {words_after - 1})"
    block_range_sql = f"sequence({first_word_sql} DIV {BLOCK_WORDS}, {last_word_sql} DIV {BLOCK_WORDS})"
    block_requests = seeds.filter("is_later").selectExpr(
        "number", "source", f"explode({block_range_sql}) AS block"
    )
    requests_by_source = block_requests.groupBy("source").agg(
        F.collect_set("block").alias("wanted")
    )
    sources = texts.withColumnRenamed("number", "source").join(
        disable_broadcast(requests_by_source), "source"
    )
    extract_blocks_udf = make_row_udf(
        _extract_blocks, "array<struct<block: long, words: binary>>"
    )
    blocks = stage(
        sources.select(
            "source", extract_blocks_udf("text", "wanted").alias("cut")
        ).select("source", F.inline("cut"))
    )
    fetched_blocks = block_requests.distinct().join(
        disable_broadcast(blocks), ["source", "block"]
    )
    blocks_by_doc = fetched_blocks.groupBy("number").agg(
        F.expr("collect_list(struct(source, block, words)) AS blocks")
    )
    seeds_by_doc = seeds.groupBy("number").agg(
        F.expr("sort_array(collect_list(struct(at, source, source_at))) AS seeds")
    )
    return texts.join(disable_broadcast(seeds_by_doc), "number").join(
        disable_broadcast(blocks_by_doc), "number", "left"
    )


@cache
def _position_weights(width: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(b"weight", position) | 1 for position in range(width)],
        np.uint64,
    )


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive words."""
    return np.correlate(word_hashes, _position_weights(width)).view(np.int64)


def _select_window_anchors(
    ngram_hashes: np.ndarray, ngrams_per_window: int
) -> np.ndarray:
    """Return the start position of each window's minimum-hash n-gram, taking the leftmost on ties."""
    windows = sliding_window_view(ngram_hashes, ngrams_per_window)
    batches = (
        windows[start : start + _WINDOWS_PER_BATCH]
        for start in range(0, len(windows), _WINDOWS_PER_BATCH)
    )
    return np.concatenate([batch.argmin(axis=1) for batch in batches]) + np.arange(
        len(windows)
    )


def _winnow(
    text: bytes, width: int, min_words: int
) -> tuple[np.ndarray, np.ndarray] | None:
    words = text.split()
    if len(words) < min_words:
        return None
    ngram_hashes = _hash_ngrams(_hash_words(words), width)
    anchor_positions = np.unique(
        _select_window_anchors(ngram_hashes, min_words - width + 1)
    )
    return ngram_hashes[anchor_positions], anchor_positions.astype(np.int32)


def _extract_blocks(text: bytes, numbers: list[int]) -> list[tuple[int, bytes]]:
    words = text.split()
    return [
        (number, b" ".join(words[number * BLOCK_WORDS : (number + 1) * BLOCK_WORDS]))
        for number in numbers
    ]


def _extend_seeds(
    words: list[bytes], seeds: list[dict], blocks: list[dict] | None, min_words: int
) -> list[Span]:
    """Extend each seed in both directions while it matches the source, and return spans of at least ``min_words``."""
    source_words, scanned_until, spans = {}, {}, []
    for block in blocks or ():
        indexed_words = enumerate(block["words"].split(), block["block"] * BLOCK_WORDS)
        source_words.setdefault(block["source"], {}).update(indexed_words)
    for seed in seeds:
        source_id = seed["source"]
        offset = seed["source_at"] - seed["at"]
        start = stop = seed["at"]
        if source_id not in source_words or start < scanned_until.get(
            (source_id, offset), 0
        ):
            continue
        get_source_word = source_words[source_id].get
        while start and words[start - 1] == get_source_word(start - 1 + offset):
            start -= 1
        while stop < len(words) and words[stop] == get_source_word(stop + offset):
            stop += 1
        scanned_until[source_id, offset] = stop
        if stop - start >= min_words:
            spans.append((start, stop))
    return spans


def _extend_anchors(
    text: bytes,
    seeds: list[dict],
    blocks: list[dict] | None,
    width: int,
    min_words: int,
) -> tuple:
    """Return the matched spans and the second-pass anchors: windows anchored at a seed that no match covers."""
    words = text.split()
    spans = _extend_seeds(words, seeds, blocks, min_words)
    word_hashes = _hash_words(words)
    is_seed = np.zeros(len(words), bool)
    is_seed[[seed["at"] for seed in seeds]] = True
    is_unmatched = is_seed[
        _select_window_anchors(_hash_ngrams(word_hashes, width), min_words - width + 1)
    ]
    for start, stop in spans:
        is_unmatched[start : stop - min_words + 1] = False
    return spans, (
        _hash_ngrams(word_hashes, min_words)[is_unmatched],
        np.flatnonzero(is_unmatched).astype(np.int32),
    )


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(
    text: bytes | None, matches: list[dict] | None
) -> tuple[str | None, int, int, list[Span]]:
    if text is None:
        return None, 0, 0, []
    is_whitespace = _IS_WHITESPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] > is_whitespace[1:]), len(text)
    )
    spans = _merge_spans((match["start"], match["stop"]) for match in matches or ())
    byte_offsets = [
        0,
        *(word_starts[word_index] for span in spans for word_index in span),
        len(text),
    ]
    deduplicated = b"".join(
        text[start:stop]
        for start, stop in zip(byte_offsets[::2], byte_offsets[1::2], strict=True)
    )
    return (
        deduplicated.decode(errors="replace"),
        len(word_starts) - 1,
        sum(stop - start for start, stop in spans),
        spans,
    )
