"""A compact file format for token ids, using one canonical, length-limited Huffman code for the whole corpus.

A dataset is a directory of three Parquet tables:

``documents``
    One row per document, sorted by ``doc_id`` within and across files: its ``part``, its token ``offset`` within
    that partition, ``n_tokens``, the encoded ``bits``, and the ``checkpoints`` that mark the start of each block.
``parts``
    One row per ``part``, with its global token offset, ``part_start``.
``code``
    A single row: the code ``lengths`` by token id, which define the canonical code, and ``block_ids``, the number of
    ids per block. This table is written last, so its presence marks the dataset as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    sliced,
)
from quoteflow.llm.documents import deduplicate_by_doc_id
from quoteflow.llm.expressions import array_literal, count_at_most
from quoteflow.llm.huffman import HuffmanCode, code_lengths
from quoteflow.llm.tokenizing import tokenize
from quoteflow.session import checkpoint_with_metrics, get_shuffle_partitions

MAX_BITS = 18
BLOCK_IDS = 256

_ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, bits binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    parts: int | None = None,
    max_bits: int = MAX_BITS,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize every text, append ``end_id``, and write the encoded ids to a new directory at ``path``.

    Writes roughly ``parts`` files, defaulting to the session's shuffle partition count. ``max_bits`` limits the code
    length and therefore the size of the decoding table. Null and empty texts produce only ``end_id``. Rows are
    deduplicated by ``doc_id``, rows with a null ``doc_id`` are dropped, and empty input produces an empty dataset.
    """
    spark = docs.sparkSession
    parts = parts or get_shuffle_partitions(spark)
    tokens, type_code = tokenize(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), tokenizer_file, end_id
    )
    percentiles = array_literal((part / parts for part in range(parts)), "double")
    tokens, metrics = checkpoint_with_metrics(
        tokens,
        firsts=F.percentile_approx("doc_id", percentiles, max(10_000, 20 * parts)),
    )
    code = HuffmanCode(
        code_lengths(_count_token_ids(tokens, type_code), max_bits), block_ids
    )

    # Encode before the shuffle and sort, since encoded documents are half the size.
    encoded = tokens.mapInArrow(partial(_encode, code, type_code), _ENCODED_SCHEMA)
    encoded = encoded.withColumn(
        "part", count_at_most((metrics["firsts"] or [])[1:], F.col("doc_id"))
    )
    partitioned = encoded.repartitionById(parts, "part").withColumn(
        "offset", _token_offset("doc_id", "part")
    )
    partitioned.sortWithinPartitions("part", "doc_id").write.parquet(
        f"{path}/documents"
    )

    totals = (
        spark.read.parquet(f"{path}/documents")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    totals.select("part", _token_offset("part").alias("part_start")).write.parquet(
        f"{path}/parts"
    )
    header = array_literal(code.lengths.tolist(), "tinyint").alias("lengths"), F.lit(
        block_ids
    ).alias("block_ids")
    spark.range(1, numPartitions=1).select(*header).write.parquet(f"{path}/code")


def read_token_files(
    spark: SparkSession, path: str, where: Column | None = None
) -> DataFrame:
    """Read and decode a dataset into ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``. The optional ``where``
    predicate filters on the other columns and is applied before decoding.
    """
    lengths, block_ids = spark.read.parquet(f"{path}/code").first()
    # Small enough to broadcast: one row per file.
    partition_starts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    encoded = spark.read.parquet(f"{path}/documents").join(partition_starts, "part")
    encoded = encoded.withColumn("start", F.col("part_start") + F.col("offset"))
    code = HuffmanCode(np.array(lengths, np.int64), block_ids)
    filtered = encoded if where is None else encoded.where(where)
    return filtered.mapInArrow(
        partial(_decode, code), "doc_id long, start long, n_tokens long, ids binary"
    )


def _token_offset(order_by: str, *partition_by: str) -> Column:
    cumulative_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")


def _count_token_ids(tokens: DataFrame, type_code: str) -> np.ndarray:
    """Count each token id across all documents. The result collected to the driver is bounded by the vocabulary size."""
    partial_counts = tokens.select("ids").mapInArrow(
        partial(_count_ids_in_partition, type_code), "id long, count long"
    )
    ids, totals = (
        np.array(partial_counts.groupBy("id").sum("count").collect(), np.int64)
        .reshape(-1, 2)
        .T
    )
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _count_ids_in_partition(
    type_code: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in sliced(batches, "ids"):
        updated_counts = np.bincount(
            to_byte_buffer(batch["ids"])[0].view(type_code), minlength=len(counts)
        )
        updated_counts[: len(counts)] += counts
        counts = updated_counts
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _encode(
    code: HuffmanCode, type_code: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "ids"):
        packed, offsets = to_byte_buffer(batch["ids"])
        counts = np.diff(offsets) // np.dtype(type_code).itemsize
        data, byte_offsets, checkpoints = code.encode(packed.view(type_code), counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": counts,
                "checkpoints": to_list_array(
                    checkpoints, lengths_to_offsets(code.blocks(counts))
                ),
                "bits": to_binary_array(data, byte_offsets),
            }
        )


def _decode(
    code: HuffmanCode, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "bits"):
        counts = batch["n_tokens"].to_numpy()
        ids = code.decode(
            *to_byte_buffer(batch["bits"]),
            batch["checkpoints"].flatten().to_numpy(),
            counts,
        )
        packed = to_binary_array(
            ids.astype("<u4", copy=False), lengths_to_offsets(counts)
        )
        yield batch.select(["doc_id", "start", "n_tokens"]).append_column("ids", packed)
