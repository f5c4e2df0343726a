"""Approximate nearest neighbours by cosine similarity, using a self-tuning inverted-file (IVF) index.

Each vector is assigned to the cell of its nearest centroid, and each query probes only its nearest
cells. The number of cells to probe (nprobe) depends on the data, so it is estimated by running an exact
search for a sample of vectors and choosing enough cells to reach the target recall.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.numbers import dot_product
from quoteflow.operators.picks import top_per_key
from quoteflow.session import checkpoint_rows

log = logging.getLogger(__name__)

# Smaller cells mean fewer candidates for the same recall, until centroid comparisons offset the saving.
CELLS_PER_SQRT_ROWS = 4
MAX_CELLS = 16_384
RANKING_BATCH_SIZE = 256
TILE_ROWS = 2048
RECALL_SAMPLE_SIZE = 256
MATCH_SCHEMA = "id string, neighbour string, similarity double"


def nearest_neighbours(
    vectors: DataFrame, k: int, recall: float = 0.92, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each string ``id``. Each ``vector`` must be non-zero.

    Returns ``k`` rows per id, or fewer if there are not enough other vectors. The ``similarity`` values are
    exact, and ``recall`` is the approximate fraction of results that are true nearest neighbours.
    """
    with_norm = vectors.withColumn("length", F.sqrt(dot_product("vector", "vector")))
    normalized = checkpoint_rows(
        with_norm.select(
            "id", F.transform("vector", lambda x: x / F.col("length")).alias("vector")
        )
    )
    # Identical vectors are interchangeable, so k + 1 duplicates are enough to answer any query.
    candidates = checkpoint_rows(
        top_per_key(normalized, ["vector"], ["id"], k + 1).drop("position")
    )
    total = candidates.count()
    if total < 2:
        return _top_matches(vectors.sparkSession.createDataFrame([], MATCH_SCHEMA), k)

    centroids = _fit_centroids(
        candidates,
        min(MAX_CELLS, total, math.ceil(CELLS_PER_SQRT_ROWS * math.sqrt(total))),
    )
    index_df = checkpoint_rows(
        candidates.withColumn("cell", _cells_to_probe(centroids, 1)(F.col("vector"))[0])
    )
    sizes = _cell_sizes(index_df, len(centroids))
    nprobe = _estimate_nprobe(normalized, index_df, centroids, k, recall)
    log.info(
        "Searching %d of %d cells for each of %d vectors", nprobe, len(centroids), total
    )

    probe_cells = _cells_to_probe(centroids, nprobe, sizes, k + 1)(F.col("vector"))
    queries = checkpoint_rows(normalized.withColumn("cells", probe_cells)).select(
        "id", "vector", F.explode("cells").alias("cell")
    )
    return _top_matches(
        _search_tiles(
            queries, index_df, _cell_sizes(queries, len(centroids)), sizes, k, tile_rows
        ),
        k,
    )


def _fit_centroids(vectors: DataFrame, num_cells: int) -> np.ndarray:
    features = vectors.select(array_to_vector("vector").alias("features"))
    centroids = np.array(
        KMeans(k=num_cells, maxIter=5, initMode="random", seed=0)
        .fit(features)
        .clusterCenters()
    )
    # Normalize the centroids, since assignment by dot product would favour those with a larger norm.
    return centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _cell_sizes(df: DataFrame, num_cells: int) -> np.ndarray:
    sizes = dict(df.groupBy("cell").count().collect())
    return np.array([sizes.get(cell, 0) for cell in range(num_cells)])


def _cells_to_probe(
    centroids: np.ndarray,
    nprobe: int,
    sizes: np.ndarray | None = None,
    min_candidates: int = 0,
) -> Callable[[Column], Column]:
    """Build a UDF returning a vector's ``nprobe`` nearest cells, or more if needed to reach ``min_candidates``."""

    @F.pandas_udf("array<int>")
    def nearest_cells(vectors: pd.Series) -> pd.Series:
        probe_cells = []
        for start in range(0, len(vectors), RANKING_BATCH_SIZE):
            batch = np.stack(vectors.iloc[start : start + RANKING_BATCH_SIZE].to_list())
            order = np.argsort(-batch @ centroids.T, axis=1, kind="stable")
            probe_counts = np.full(len(order), nprobe)
            if sizes is not None:
                probe_counts = np.maximum(
                    probe_counts,
                    1 + (sizes[order].cumsum(axis=1) < min_candidates).sum(axis=1),
                )
            probe_cells += [
                cells[:length].astype(np.int32)
                for cells, length in zip(order, probe_counts)
            ]
        return pd.Series(probe_cells)

    return nearest_cells


def _estimate_nprobe(
    normalized: DataFrame,
    index_df: DataFrame,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate how many cells to probe to reach ``recall``, using an exact search on a sample as ground truth."""
    sample = pd.DataFrame(
        normalized.orderBy(F.xxhash64("id")).take(RECALL_SAMPLE_SIZE),
        columns=normalized.columns,
    )
    match_tile = _make_tile_matcher(k)

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matches = match_tile(sample, batch)
            yield matches.assign(
                cell=matches["neighbour"].map(batch.set_index("id")["cell"])
            )

    matches = index_df.mapInPandas(search_batches, f"{MATCH_SCHEMA}, cell int")
    ground_truth = (
        top_per_key(matches, ["id"], [F.desc("similarity"), "neighbour"], k)
        .select("id", "cell")
        .collect()
    )
    order = np.argsort(-np.stack(sample["vector"]) @ centroids.T, axis=1, kind="stable")
    ranks = dict(zip(sample["id"], np.argsort(order, axis=1)))
    return 1 + int(
        np.quantile(
            [ranks[query_id][cell] for query_id, cell in ground_truth],
            recall,
            method="higher",
        )
    )


def _search_tiles(
    queries: DataFrame,
    index_df: DataFrame,
    query_sizes: np.ndarray,
    index_sizes: np.ndarray,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Compare each cell's queries with its indexed vectors, in tiles of up to about ``tile_rows`` per side."""

    def num_buckets(sizes: np.ndarray) -> Column:
        return F.lit(np.maximum(1, np.ceil(sizes / tile_rows)).astype(np.int32))[
            F.col("cell")
        ]

    def assign_bucket(sizes: np.ndarray) -> Column:
        return F.pmod(F.hash("id"), num_buckets(sizes))

    def explode_buckets(sizes: np.ndarray) -> Column:
        return F.explode(F.sequence(F.lit(0), num_buckets(sizes) - 1))

    tile_keys = ["cell", "row", "column"]
    left = queries.select(
        "*",
        assign_bucket(query_sizes).alias("row"),
        explode_buckets(index_sizes).alias("column"),
    )
    right = index_df.select(
        "*",
        explode_buckets(query_sizes).alias("row"),
        assign_bucket(index_sizes).alias("column"),
    )
    return (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInPandas(_make_tile_matcher(k), MATCH_SCHEMA)
    )


def _make_tile_matcher(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Build the exact search function for one tile. It is a closure, so executors do not need this package."""

    def match_tile(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"id": [], "neighbour": [], "similarity": []})
        similarities = np.stack(queries["vector"]) @ np.stack(candidates["vector"]).T
        num_matches = min(k + 1, len(candidates))
        top_indices = np.argpartition(-similarities, num_matches - 1, axis=1)[
            :, :num_matches
        ]
        matches = pd.DataFrame(
            {
                "id": queries["id"].to_numpy().repeat(num_matches),
                "neighbour": candidates["id"].to_numpy()[top_indices.ravel()],
                "similarity": np.take_along_axis(similarities, top_indices, axis=1)
                .ravel()
                .clip(-1, 1),
            }
        )
        return matches[matches["id"] != matches["neighbour"]]

    return match_tile


def _top_matches(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_per_key(matches, ["id"], [F.desc("similarity"), "neighbour"], k)
    return ranked.select("id", "position", "neighbour", "similarity")
