"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are sorted by ascending document frequency. Two sets that meet the threshold must share a shingle within
short prefixes of that order, and must share ``depth`` shingles if both prefixes are extended by ``depth - 1``. The
depth is chosen per document, trading the extra postings scanned for a longer prefix against the verifications
saved. Candidate pairs with enough matches are verified against their full texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.numbers import integer_divide
from quoteflow.llm.batches import mix64
from quoteflow.llm.documents import join_findings, deduplicate_by_doc_id
from quoteflow.llm.expressions import text_or_empty
from quoteflow.llm.shingles import ENTRY_DTYPE, find_shared_shingles, shingle_set
from quoteflow.operators.components import connected_components
from quoteflow.operators.lookup import lookup_join
from quoteflow.session import checkpoint_rows, checkpoint_with_metrics

SHINGLE_WORDS = 5
THRESHOLD = 0.8

MAX_DEPTH = 16
# Cost of verifying one shingle, relative to scanning one posting.
VERIFY_COST = 0.25
# Approximate maximum number of a shingle's postings on each side of a join tile.
TILE_POSTINGS = 1024
# Stop the leader passes once the remaining comparisons per posting drop to this level.
SETTLED_WORK = 8
# Minimum number of postings for a shingle at which sketches justify their size.
SKETCHED_POSTINGS = 16

_SKETCH_WORDS = 8
_PREFIX_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_shingles", "n_own", "depth"], pa.int64())
    | dict.fromkeys(["prefix", "sketch"], pa.list_(pa.int64()))
)


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Two documents are linked if their shingle sets (see :func:`~quoteflow.llm.shingles.shingle_set`) have a
    Jaccard similarity of at least ``threshold``. Pairs already known to be in the same cluster are skipped,
    so a large cluster of near-duplicates costs about one verification per member.

    Null and blank texts have no shingles and are never linked. Rows are deduplicated by ``doc_id``, and rows with
    a null id are dropped. Empty input produces an empty result.
    """
    index = PrefixIndex.of(docs, shingle_words, threshold)
    clusters = index.classes().withColumnsRenamed(
        {"doc_id": "original", "group": "component_id"}
    )
    members = lookup_join(index.members, clusters, ["original"], "left")
    return members.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "original").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each cluster found by :func:`cluster_near_duplicates`.

    Rows with a null id cannot be compared and are kept.
    """
    unique_docs = deduplicate_by_doc_id(docs)
    clusters = cluster_near_duplicates(unique_docs, shingle_words, threshold)
    duplicates = clusters.where(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias("key")
    )
    return join_findings(
        unique_docs.unionByName(docs.where(F.isnull("doc_id"))),
        F.col("doc_id"),
        duplicates,
        "left_anti",
    )


@dataclass(frozen=True)
class PrefixIndex:
    """A prefix index over the distinct texts of a corpus.

    ``members`` maps each ``doc_id`` to ``n_shingles`` and its canonical id, ``original`` (the lowest id with the same
    text). ``prefixes`` and ``texts`` contain only canonical documents with enough shared shingles to possibly match.
    """

    members: DataFrame
    prefixes: DataFrame
    texts: DataFrame
    shingle_words: int
    threshold: Fraction

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
    ) -> PrefixIndex:
        """Build a prefix index from ``docs``."""
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Need shingles of at least one word and a threshold in (0, 1]."
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        docs = deduplicate_by_doc_id(docs.select(F.col("doc_id").cast("long"), "text"))
        members = checkpoint_rows(_with_canonical_ids(docs))
        duplicates = members.where(F.col("doc_id") != F.col("original")).select(
            "doc_id"
        )
        canonical_docs = lookup_join(docs, duplicates, ["doc_id"], "left_anti")
        sizes, prefixes = find_shared_shingles(
            canonical_docs,
            shingle_words,
            exact_threshold,
            partial(_choose_prefix, exact_threshold),
            _PREFIX_SCHEMA,
        )
        prefixes = checkpoint_rows(prefixes)
        texts = checkpoint_rows(
            lookup_join(docs, prefixes.select("doc_id"), ["doc_id"], "left_semi")
        )
        members = checkpoint_rows(
            lookup_join(
                members, sizes.withColumnRenamed("doc_id", "original"), ["original"]
            )
        )
        return cls(members, prefixes, texts, shingle_words, exact_threshold)

    def pairs(self) -> DataFrame:
        """Return all linked pairs of canonical documents (``a`` < ``b``) with their ``jaccard`` similarity.

        The output is quadratic in cluster size; use :meth:`classes` unless you need every pair.
        """
        postings = _build_postings(self.prefixes.withColumn("group", F.col("doc_id")))
        return self._remaining_links(
            postings, _find_cross_group_shingles(postings, seed=0)
        )

    def classes(self) -> DataFrame:
        """Return each ``doc_id`` in ``prefixes`` with its ``group``, the lowest id in its cluster.

        Each pass compares two leaders per prefix shingle with that shingle's other postings and merges the linked
        groups. Once further passes are no longer worthwhile, all remaining cross-group pairs are compared.
        """
        prefixes = self.prefixes.withColumn("group", F.col("doc_id"))
        previous_cost = math.inf
        for seed in count():
            postings = _build_postings(prefixes)
            cost = F.sum(F.col("outsiders").cast("double") * F.col("postings"))
            shingle_stats, metrics = checkpoint_with_metrics(
                _find_cross_group_shingles(postings, seed),
                work=cost,
                postings=F.sum("postings"),
            )
            if not metrics["postings"]:
                break
            if metrics["work"] > previous_cost / 2 or (
                seed and metrics["work"] <= SETTLED_WORK * metrics["postings"]
            ):
                prefixes = _merge_linked_groups(
                    prefixes, self._remaining_links(postings, shingle_stats)
                )
                break
            is_leader = F.col("doc_id").isin(F.col("most_typical"), F.col("drawn"))
            links = self._links(
                lookup_join(postings, shingle_stats, ["token"]),
                is_leader,
                n_probes=F.lit(2),
            )
            prefixes = _merge_linked_groups(prefixes, links)
            previous_cost = metrics["work"]
        return prefixes.select("doc_id", "group")

    def _remaining_links(
        self, postings: DataFrame, shingle_stats: DataFrame
    ) -> DataFrame:
        """Find all cross-group links. At least one side of each is outside the shingle's largest group."""
        is_probe = F.col("group") != F.col("largest_group")
        return self._links(
            lookup_join(postings, shingle_stats, ["token"]),
            is_probe,
            n_probes=F.col("outsiders"),
        )

    def _links(
        self, postings: DataFrame, is_probe: Column, n_probes: Column
    ) -> DataFrame:
        """Return the verified links between each probe and the other postings of the same shingle."""
        candidates = checkpoint_rows(
            _generate_candidate_pairs(postings, is_probe, n_probes, self.threshold)
        )
        endpoints = candidates.withColumn("doc_id", F.explode(F.array("a", "b")))
        texts = lookup_join(
            self.texts, endpoints.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        pairs = (
            lookup_join(endpoints, texts, ["doc_id"])
            .groupBy("a", "b")
            .agg(F.collect_list("text").alias("texts"))
        )
        return pairs.mapInArrow(
            partial(_verify_pairs, self.shingle_words, self.threshold),
            "a long, b long, jaccard double",
        )


def choose_depth(counts: np.ndarray, n_shingles: int, min_overlap: int) -> int:
    """Return the lowest-cost depth, given the ascending document frequencies of a document's shared shingles.

    The cost model counts the postings scanned for the prefix, plus one verification per ``depth`` postings.
    """
    depths = np.arange(1, min(MAX_DEPTH, min_overlap) + 1)
    postings = np.cumsum(counts - 1)[len(counts) - min_overlap + depths - 1]
    return int(
        depths[np.argmin(postings + postings / depths * n_shingles * VERIFY_COST)]
    )


def _with_canonical_ids(docs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to ``original``, the lowest id with the same text. Null and blank texts keep their own id."""
    digest = F.when(text_or_empty().rlike(r"\S"), F.unhex(F.sha2("text", 256))).alias(
        "digest"
    )
    digests = checkpoint_rows(docs.select("doc_id", digest))
    groups = (
        digests.dropna()
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
    )
    members = lookup_join(
        digests.dropna(), groups.where(F.col("copies") > 1), ["digest"], "left"
    )
    members = members.unionByName(
        digests.where(F.isnull("digest")), allowMissingColumns=True
    )
    return members.select("doc_id", F.coalesce("original", "doc_id").alias("original"))


def _choose_prefix(
    threshold: Fraction, doc_id: int, n_shingles: int, entries: np.ndarray
) -> dict:
    """Compute a document's depth and prefix, omitting the ``n_own`` unshared shingles that sort first.

    Each shared shingle also flips one ``sketch`` bit, so the Hamming distance between two sketches is a lower bound
    on the size of the sets' symmetric difference.
    """
    entries = entries[np.lexsort((entries["token"], entries["count"]))]
    min_overlap = math.ceil(threshold * n_shingles)
    depth = choose_depth(entries["count"], n_shingles, min_overlap)
    n_bits = 64 * _SKETCH_WORDS
    flip_counts = np.bincount(
        mix64(entries["token"].astype(np.uint64)).astype(np.int64) % n_bits,
        minlength=n_bits,
    )
    return {
        "doc_id": doc_id,
        "n_shingles": n_shingles,
        "n_own": n_shingles - len(entries),
        "depth": depth,
        "prefix": entries["token"][: len(entries) - min_overlap + depth].copy(),
        "sketch": np.packbits(flip_counts % 2).view(np.int64),
    }


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Explode prefixes into one row per shingle (``token``). ``rest`` counts the set's shingles from that one on."""
    postings = prefixes.select("*", F.posexplode("prefix").alias("place", "token"))
    return postings.withColumn(
        "rest", F.col("n_shingles") - F.col("n_own") - F.col("place")
    ).drop("prefix", "place")


def _find_cross_group_shingles(postings: DataFrame, seed: int) -> DataFrame:
    """Return the shingles whose postings span multiple groups, each with its counts and two leader documents.

    One leader has the lowest fraction of unshared shingles, making it the likely source of the near-duplicates.
    The other is sampled from one of the smallest groups.
    """
    sample_key = F.struct(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    group_stats = postings.groupBy("token", "group").agg(
        F.count("*").alias("members"),
        F.min(sample_key).alias("draw"),
        F.min(
            F.struct(F.col("n_own") / F.col("n_shingles"), sample_key.alias("draw"))
        ).alias("typical"),
    )
    shingle_stats = group_stats.groupBy("token").agg(
        F.sum("members").alias("postings"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max(F.struct("members", "group"))["group"].alias("largest_group"),
        F.min("typical")["draw"]["doc_id"].alias("most_typical"),
        F.min(F.struct("members", "draw"))["draw"]["doc_id"].alias("drawn"),
    )
    return shingle_stats.where(F.col("outsiders") > 0)


def _generate_candidate_pairs(
    postings: DataFrame, is_probe: Column, n_probes: Column, threshold: Fraction
) -> DataFrame:
    """Return the cross-group pairs ``a``, ``b`` whose match count is at least the smaller of their depths.

    Each shingle's probes and postings are hashed into tiles, and each pair of tiles gets its own salted join key.
    """
    sketch = F.when(F.col("postings") >= SKETCHED_POSTINGS, F.col("sketch"))
    postings = postings.withColumns({"is_probe": is_probe, "sketch": sketch})
    n_row_tiles, n_col_tiles = (
        F.ceil(n / TILE_POSTINGS) for n in (n_probes, F.col("postings"))
    )
    fields = F.struct(
        "doc_id", "group", "is_probe", "n_shingles", "n_own", "depth", "rest", "sketch"
    )

    def assign_tile(n_tiles: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id"), n_tiles)

    def explode_tiles(n_tiles: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n_tiles - 1))

    probes = postings.where("is_probe")
    probes = probes.select(
        "token",
        assign_tile(n_row_tiles).alias("row"),
        explode_tiles(n_col_tiles).alias("column"),
        fields.alias("x"),
    )
    targets = postings.select(
        "token",
        explode_tiles(n_row_tiles).alias("row"),
        assign_tile(n_col_tiles).alias("column"),
        fields.alias("y"),
    )
    x, y = F.col("x"), F.col("y")
    should_compare = (x.group != y.group) & (~y.is_probe | (x.doc_id < y.doc_id))
    matches = probes.join(targets.hint("merge"), ["token", "row", "column"]).where(
        should_compare & _passes_pruning_filters(x, y, threshold)
    )
    pairs = matches.groupBy(
        F.least(x.doc_id, y.doc_id).alias("a"),
        F.greatest(x.doc_id, y.doc_id).alias("b"),
        F.least(x.depth, y.depth).alias("depth"),
    )
    return pairs.count().where(F.col("count") >= F.col("depth")).select("a", "b")


def _passes_pruning_filters(x: Column, y: Column, threshold: Fraction) -> Column:
    """Use positional, size and sketch filters to check if a match can be among a linked pair's first ``depth``."""
    total_size = x.n_shingles + y.n_shingles
    scale = threshold.numerator + threshold.denominator
    min_overlap = integer_divide(total_size * threshold.numerator + scale - 1, scale)
    hamming_distance = sum(
        F.bit_count(x.sketch[word].bitwiseXOR(y.sketch[word]))
        for word in range(_SKETCH_WORDS)
    )
    return (
        (F.least(x.rest, y.rest) + F.least(x.depth, y.depth) > min_overlap)
        & (F.least(x.n_shingles - x.n_own, y.n_shingles - y.n_own) >= min_overlap)
        & (
            x.n_own + y.n_own + F.zeroifnull(hamming_distance)
            <= total_size - 2 * min_overlap
        )
    )


def _verify_pairs(
    shingle_words: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similarities = []
        for texts in batch["texts"]:
            first, second = (shingle_set(text, shingle_words) for text in texts.as_py())
            overlap = len(first & second)
            similarities.append(Fraction(overlap, len(first) + len(second) - overlap))
        scored = batch.select(["a", "b"]).append_column(
            "jaccard", pa.array(map(float, similarities), pa.float64())
        )
        yield scored.filter(
            pa.array(
                (similarity >= threshold for similarity in similarities), pa.bool_()
            )
        )


def _merge_linked_groups(prefixes: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the groups connected by ``links``, labelling each merged group with its lowest id."""
    links, metrics = checkpoint_with_metrics(links, links=F.count("*"))
    if not metrics["links"]:
        return prefixes
    endpoints = links.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    endpoints = lookup_join(endpoints, prefixes.select("doc_id", "group"), ["doc_id"])
    edges = endpoints.groupBy("a", "b").agg(
        F.min("group").alias("low"), F.max("group").alias("high")
    )
    edges = checkpoint_rows(
        edges.select(F.col("low").alias("a"), F.col("high").alias("b"))
    )
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    components = connected_components(nodes, edges).select(
        F.col("node").alias("group"), "lowest"
    )
    regrouped = lookup_join(prefixes, components, ["group"], "left")
    return checkpoint_rows(
        regrouped.withColumn("group", F.coalesce("lowest", "group")).drop("lowest")
    )
