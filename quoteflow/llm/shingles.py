"""Extract word shingles and find those each document shares with others, along with their document frequencies."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quoteflow.llm.batches import (
    RollingHash,
    TokenizedTexts,
    to_binary_array,
    to_byte_buffer,
    limit_arrow_batch_size,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
    sliced,
)
from quoteflow.session import checkpoint_with_metrics, get_shuffle_partitions

# Record for a shared shingle: its document frequency and its integer id.
ENTRY_DTYPE = np.dtype([("count", "<f4"), ("token", "<i8")])

LANE_SHINGLES = 3_000_000
HOT_DOCUMENTS = 1000
MAX_HOT_SHINGLES = 1 << 17

_SUMMARY_SCHEMA = "doc_id array<long>, salt array<long>, n_shingles array<long>, hash array<long>, documents array<long>, total long"


def shingle_set(text: str | None, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return a text's distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased.

    A text with fewer words yields a single shingle, and an empty text yields none.
    """
    words = (text or "").encode().lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's :func:`shingle_set`, returning parallel arrays of ascending text indices and 64-bit hashes."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    doc_indices = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
    hashes = RollingHash(words).at(
        concat_ranges(words.offsets[:-1], shingle_counts), shingle_lengths[doc_indices]
    )
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        hashes[start:end].sort()
    unique_indices = find_run_starts(doc_indices, hashes)
    return doc_indices[unique_indices], hashes[unique_indices].view(np.int64)


def find_shared_shingles(
    docs: DataFrame,
    shingle_words: int,
    min_shared_fraction: Fraction,
    build_row: Callable[[int, int, np.ndarray], dict],
    schema: pa.Schema,
) -> tuple[DataFrame, DataFrame]:
    """Find and count the shingles shared between documents. ``docs`` must have unique ids and is scanned twice.

    Returns two DataFrames: every ``doc_id`` with its ``n_shingles``, and one row of ``schema`` per document that
    shares at least ``min_shared_fraction`` of its shingles. ``build_row`` creates that row from the ``doc_id``,
    ``n_shingles`` and an ``ENTRY_DTYPE`` array of the document's shared shingles.

    Shingles are shuffled as packed blocks of 32-bit codes (the low bits of each hash) to a hash bucket, or lane,
    chosen by the high bits. The bucket count targets ``LANE_SHINGLES`` shingles per bucket. Rare hash collisions can
    merge distinct shingles, but identical shingles always match. Shared shingles are then shuffled again by document.
    To avoid skew, hot shingles are counted in the first scan and bucketed by document id instead of by shingle hash.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    summaries = texts.mapInArrow(
        partial(_summarize_slices, shingle_words), _SUMMARY_SCHEMA
    )
    summaries, metrics = checkpoint_with_metrics(
        summaries, shingles=F.coalesce(F.sum("total"), F.lit(0))
    )
    doc_sizes = summaries.select(F.inline(F.arrays_zip("doc_id", "salt", "n_shingles")))
    partial_counts = summaries.select(F.inline(F.arrays_zip("hash", "documents")))
    hot_shingles = partial_counts.groupBy("hash").agg(
        F.sum("documents").alias("documents")
    )
    hot_shingles = (
        hot_shingles.where(F.col("documents") >= HOT_DOCUMENTS)
        .orderBy(F.desc("documents"), "hash")
        .limit(MAX_HOT_SHINGLES)
    )
    hot_hashes, hot_counts = np.array(hot_shingles.collect(), np.int64).reshape(-1, 2).T

    n_partitions = get_shuffle_partitions(docs.sparkSession)
    lanes = n_partitions * max(
        1, math.ceil(metrics["shingles"] / (n_partitions * LANE_SHINGLES))
    )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return (
            df.withColumn("part", F.col("to") % n_partitions)
            .repartitionById(n_partitions, "part")
            .groupBy("part", "to")
        )

    def build_output_rows(blocks: pa.Table, bucket_docs: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [
                build_row(*doc)
                for doc in _gather_document_entries(
                    min_shared_fraction, blocks, bucket_docs
                )
            ],
            schema,
        )

    shingle_blocks = texts.mapInArrow(
        partial(_partition_shingles, shingle_words, lanes, hot_hashes),
        "to int, ids binary, codes binary",
    )
    counted_blocks = group_by_bucket(shingle_blocks).applyInArrow(
        lambda blocks: _count_partition_shingles(lanes, hot_counts, blocks),
        "to int, ids binary, codes binary, counts binary, lane long",
    )
    bucket_docs = group_by_bucket(
        doc_sizes.withColumn("to", (F.col("salt") % lanes).cast("int"))
    )
    return doc_sizes.drop("salt"), group_by_bucket(counted_blocks).cogroup(
        bucket_docs
    ).applyInArrow(build_output_rows, from_arrow_schema(schema))


def _summarize_slices(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch slice, with each document's shingle count and the shingles shared within the slice."""
    for batch in sliced(batches):
        doc_indices, hashes = shingle_hashes(batch["text"], shingle_words)
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        columns = {
            "doc_id": batch["doc_id"].to_numpy(),
            "salt": _compute_salts(batch["doc_id"].to_numpy()),
            "n_shingles": np.bincount(doc_indices, minlength=batch.num_rows),
            "hash": unique_hashes[counts > 1],
            "documents": counts[counts > 1],
        }
        row = {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in columns.items()
        }
        yield pa.record_batch({**row, "total": [len(hashes)]})


def _partition_shingles(
    shingle_words: int,
    lanes: int,
    hot_hashes: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack shingles into one block per batch slice and bucket.

    Buckets numbered ``lanes`` and above hold hot shingles, encoded as their index in ``hot_hashes``.
    """
    for batch in sliced(batches):
        doc_indices, hashes = shingle_hashes(batch["text"], shingle_words)
        ids = batch["doc_id"].to_numpy()[doc_indices]
        bucket_ids = (hashes >> 32) % lanes
        codes = hashes.astype(np.uint32)
        hot_ranks = pc.index_in(hashes, pa.array(hot_hashes)).fill_null(-1).to_numpy()
        hot_indices = np.flatnonzero(hot_ranks >= 0)
        bucket_ids[hot_indices], codes[hot_indices] = (
            lanes + _compute_salts(ids[hot_indices]) % lanes,
            hot_ranks[hot_indices],
        )
        yield pa.record_batch(_pack_by_partition(bucket_ids, ids=ids, codes=codes))


def _count_partition_shingles(
    lanes: int, hot_counts: np.ndarray, blocks: pa.Table
) -> pa.Table:
    """Count the shingles in one bucket and pack the shared ones into one block per document bucket."""
    # Hot shingles are salted across buckets, so use a single bucket id to keep their tokens consistent.
    bucket_id = min(blocks["to"][0].as_py(), lanes)
    ids = _unpack_column(blocks, "ids", np.int64)
    codes = _unpack_column(blocks, "codes", np.uint32)
    if bucket_id == lanes:
        counts = hot_counts[codes]
    else:
        is_shared, counts = _find_duplicate_codes(codes)
        ids, codes = ids[is_shared], codes[is_shared]
    output_columns = _pack_by_partition(
        _compute_salts(ids) % lanes,
        ids=ids,
        codes=codes,
        counts=counts.astype(ENTRY_DTYPE["count"]),
    )
    return pa.table(
        {**output_columns, "lane": np.full(len(output_columns["to"]), bucket_id)}
    )


def _find_duplicate_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the duplicated codes and the occurrence count for each selected element.

    Most codes are unique and are left out of the lookup table to save memory.
    """
    sorted_codes = np.sort(codes)
    duplicate_codes, repeat_counts = np.unique(
        sorted_codes[1:][sorted_codes[1:] == sorted_codes[:-1]], return_counts=True
    )
    indices = pc.index_in(codes, pa.array(duplicate_codes))
    return (
        indices.is_valid().to_numpy(zero_copy_only=False),
        repeat_counts[indices.drop_null().to_numpy()] + 1,
    )


def _gather_document_entries(
    min_shared_fraction: Fraction, blocks: pa.Table, bucket_docs: pa.Table
) -> Iterator[tuple]:
    """Return the id, shingle count and shared entries of each document in a bucket that meets ``min_shared_fraction``."""
    bucket_docs = bucket_docs.sort_by("doc_id")
    doc_ids = bucket_docs["doc_id"].to_numpy()
    doc_sizes = bucket_docs["n_shingles"].to_numpy()
    doc_indices = doc_ids.searchsorted(_unpack_column(blocks, "ids", np.int64))
    shared_counts = np.bincount(doc_indices, minlength=len(doc_ids))
    meets_threshold = (shared_counts > 0) & (
        shared_counts * min_shared_fraction.denominator
        >= doc_sizes * min_shared_fraction.numerator
    )
    entry_indices = np.flatnonzero(meets_threshold[doc_indices])
    entry_indices = entry_indices[np.argsort(doc_indices[entry_indices])]

    bucket_ids = np.repeat(
        blocks["lane"].to_numpy(), pc.binary_length(blocks["codes"]).to_numpy() // 4
    )
    entries = np.empty(len(entry_indices), ENTRY_DTYPE)
    entries["count"] = _unpack_column(blocks, "counts", ENTRY_DTYPE["count"])[
        entry_indices
    ]
    entries["token"] = (
        bucket_ids[entry_indices] << 32
        | _unpack_column(blocks, "codes", np.uint32)[entry_indices]
    )
    return zip(
        doc_ids[meets_threshold].tolist(),
        doc_sizes[meets_threshold].tolist(),
        np.split(entries, np.cumsum(shared_counts[meets_threshold])),
    )


def _compute_salts(ids: np.ndarray) -> np.ndarray:
    return (mix64(ids.view(np.uint64)) >> 1).view(np.int64)


def _pack_by_partition(
    bucket_ids: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack each column into one binary value per distinct bucket, with the destination bucket id in ``to``."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    run_starts = find_run_starts(bucket_ids[order])
    packed = {
        name: to_binary_array(values[order], np.append(run_starts, len(order)))
        for name, values in columns.items()
    }
    return {"to": pa.array(bucket_ids[order[run_starts]], pa.int32()), **packed}


def _unpack_column(blocks: pa.Table, name: str, kind: np.dtype | type) -> np.ndarray:
    return to_byte_buffer(blocks[name].combine_chunks())[0].view(kind)
