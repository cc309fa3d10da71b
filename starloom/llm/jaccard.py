"""Jaccard similarity join on documents' word n-gram sets, using MinHash LSH banding.

1. Documents with identical n-gram sets are deduplicated into one *node*, which records its number of copies.
2. Nodes are shuffled on their band hashes. Two nodes are a candidate pair if they share a bucket in any band.
3. Buckets are verified in *bucket groups*, keyed by their minimum node id (``home``). Similar texts share most
   buckets and so fall into few groups, and a node's n-grams are shuffled once per group instead of once per
   band or candidate.
4. Large groups are split into partitions, and each pair of partitions forms a *cell*. A cell compares the full
   n-gram sets of its candidates, and returns one row per node rather than per pair.

Each pair is assigned to the group of its first matching band, so it is counted exactly once.

Counting links requires every cell, but clustering doesn't: comparing adjacent partitions connects most of a large
group, after which only the nodes outside its largest component need to be compared with all others.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from starloom.llm.batches import (
    flatten_lists,
    get_list_lengths,
    columns_to_numpy,
    map_column_values,
    find_run_starts,
    hash_integers,
)
from starloom.llm.columns import row_key, temp_column_name, text_bytes
from starloom.llm.sieve import split_by_key_bitmap
from starloom.operators.graphs import connected_components
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import ScratchDirectory, materialize

_SKETCH_SCHEMA = "digest binary, size long, buckets array<long>"
_VERIFIED_SCHEMA = "node long, root long, links long"
_NGRAM_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose n-gram sets (n = ``words``) have a similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall`` (higher for more similar pairs), using at
    most ``max_hashes`` hashes. ``part_nodes`` and ``part_grams`` control task size and don't affect results.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    part_nodes: int = 1024
    part_grams: int = 2**20

    def banding(self) -> tuple[int, int]:
        """Return the band count and rows per band that meet the target recall with the fewest false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.threshold**rows_per_band) ** num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall}"
        )


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` (the number of similar rows) for each input row.

    Transitively linked rows form a cluster, and ``class_id`` is its minimum id. Words are compared without
    normalization. A text with fewer than n words yields one n-gram of all its words, so null, empty and blank
    texts are duplicates of each other. Ids may be null or duplicated: every row counts, and a cluster with only
    null ids has a null ``class_id``. Other columns are ignored, and empty input produces empty output.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        graph = _SimilarityGraph(docs, similarity, scratch)
        verified = graph.verify(graph.visits)
        link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
        clusters = lookup_join(
            graph.classes(_find_components(verified)), link_counts, "node"
        )
        clusters = clusters.selectExpr(
            "digest",
            "first.doc_id AS class_id",
            "copies - 1 + zeroifnull(links) AS n_links",
        )
        return materialize(
            lookup_join(graph.rows, clusters, "digest").select(
                "key.doc_id", "class_id", "n_links"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the minimum id (nulls last) per ``jaccard_join`` cluster, preserving all columns.

    Links aren't counted, so the cost of a cluster of near-duplicates is linear in its size.
    """
    key_column = temp_column_name()
    with ScratchDirectory(docs.sparkSession) as scratch:
        graph = _SimilarityGraph(docs, similarity, scratch)
        clusters = (
            graph.classes(graph.components())
            .filter("members > 1")
            .select("digest", "first")
        )
        cluster_members = lookup_join(graph.rows, clusters, "digest", "inner")
        cluster_members = materialize(
            cluster_members.select(
                col("key").alias(key_column), expr("key = first AS stays")
            ).distinct()
        )
    candidates, unique_docs = split_by_key_bitmap(
        docs.withColumn(key_column, row_key("text")), cluster_members, key_column
    )
    deduplicated = candidates.dropDuplicates([key_column]).join(
        cluster_members.filter("NOT stays").select(key_column), key_column, "left_anti"
    )
    return unique_docs.drop(key_column).union(deduplicated.drop(key_column))


def hash_word_ngrams(text: bytes, words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct word n-grams."""
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
    ngram_size = min(words, len(word_hashes))
    ngrams = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        ngrams = hash_integers(ngrams ^ word_hashes[offset : offset + len(ngrams)])
    ngrams.sort()
    return ngrams[find_run_starts(ngrams)]


class _SimilarityGraph:
    """Document similarity graph with one node per distinct n-gram set.

    ``visits`` holds the nodes' bucket group memberships. ``rows`` maps each row's ``key`` to its set's ``digest``.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchDirectory
    ):
        factors = (
            np.random.default_rng(0).integers(
                2**32, size=similarity.banding(), dtype=np.uint32
            )
            | 1
        )
        sketch = map_column_values(
            text_bytes(),
            _SKETCH_SCHEMA,
            lambda: partial(_compute_minhash_sketch, similarity.words, factors),
        ).alias("sketch")
        sketches = scratch.store(
            docs.select(row_key("text").alias("key"), sketch).select("key", "sketch.*")
        )
        nodes = sketches.groupBy("digest").agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            *(first(c).alias(c) for c in ("size", "buckets")),
        )
        self._docs = docs
        self._similarity = similarity
        self._scratch = scratch
        self._nodes = scratch.store(
            nodes.withColumn("node", monotonically_increasing_id())
        )
        self.rows, self.visits = sketches.select("key", "digest"), scratch.store(
            _assign_bucket_groups(self._nodes)
        )

    def verify(
        self, memberships: DataFrame, neighbours_only: bool = False
    ) -> DataFrame:
        """Return ``_verify_candidates`` results for ``memberships``, skipping pairs of two ``settled`` nodes."""
        similarity = self._similarity
        store = self._scratch.store
        assigned_nodes = store(
            self._nodes.join(
                _assign_partitions(memberships, similarity, neighbours_only), "node"
            )
        )
        cells = _cells(self._docs, assigned_nodes, similarity).groupBy(
            "home", "low", "high"
        )
        return store(
            cells.applyInArrow(
                lambda cell: _verify_candidates(cell, similarity.threshold),
                _VERIFIED_SCHEMA,
            )
        )

    def components(self) -> DataFrame:
        """Return the same connected components as full verification, skipping only pairs already connected."""
        initial_components = _find_components(
            self.verify(self.visits, neighbours_only=True)
        )
        unresolved = self._scratch.store(
            _unfinished(self.visits, initial_components, self._similarity)
        )
        if unresolved.isEmpty():
            return initial_components
        return _find_components(
            self.verify(unresolved)
            .select("node", "root")
            .union(initial_components.select("node", "component"))
        )

    def classes(self, components: DataFrame) -> DataFrame:
        """Return ``node``, ``digest`` and ``copies`` with the cluster's minimum key (``first``) and size (``members``)."""
        labelled = _with_component(self._nodes.drop("buckets"), components)
        cluster_stats = labelled.groupBy("component").agg(
            F.min("key").alias("first"), F.sum("copies").alias("members")
        )
        return lookup_join(labelled, cluster_stats, "component").select(
            "node", "digest", "copies", "first", "members"
        )


def _find_components(verified: DataFrame) -> DataFrame:
    return connected_components(
        verified.filter("node != root").selectExpr("node AS src", "root AS dst")
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component``. An isolated node forms its own component."""
    return lookup_join(rows, components, "node").withColumn(
        "component", coalesce("component", "node")
    )


def _compute_minhash_sketch(
    words: int, factors: np.ndarray, text: bytes
) -> tuple[bytes, int, np.ndarray]:
    """Return the n-gram set's digest, its size and its bucket in each band. Each odd factor permutes the hashes."""
    ngrams = hash_word_ngrams(text, words)
    hashes32 = ngrams.astype(np.uint32)
    chunks = (
        hashes32[start : start + _NGRAM_BATCH_SIZE]
        for start in range(0, len(hashes32), _NGRAM_BATCH_SIZE)
    )
    signature = np.minimum.reduce(
        [(factors[..., None] * chunk).min(axis=-1) for chunk in chunks]
    )
    buckets = np.arange(len(factors), dtype=np.uint64) << np.uint64(32)
    for row in signature.T:
        buckets = hash_integers(buckets ^ row)
    return xxhash.xxh3_128_digest(ngrams), len(ngrams), buckets.view(np.int64)


def _assign_bucket_groups(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and group (``home``) of its shared buckets, with the ``bands`` that map to it.

    ``settled`` is initialized to false.
    """
    banded = nodes.select("node", "size", posexplode("buckets").alias("band", "bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("home"), F.count("*").alias("members")
    )
    collisions = lookup_join(banded, buckets.filter("members > 1"), "bucket", "inner")
    return collisions.groupBy("node", "size", "home").agg(
        collect_list("band").alias("bands"), expr("false AS settled")
    )


def _unfinished(
    memberships: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the memberships of bucket groups that have non-adjacent partitions and span multiple components.

    Nodes in a group's largest component are marked ``settled``.
    """
    partition_counts = memberships.groupBy("home").agg(
        _count_partitions(lit(True), similarity).alias("parts")
    )
    labelled = _with_component(
        lookup_join(
            memberships,
            partition_counts.filter("parts > 2").select("home"),
            "home",
            "inner",
        ),
        components,
    )
    component_sizes = labelled.groupBy("home", "component").agg(
        F.count("*").alias("nodes")
    )
    group_stats = component_sizes.groupBy("home").agg(
        expr("max((nodes, component)) AS largest"), F.count("*").alias("components")
    )
    unresolved = lookup_join(
        labelled, group_stats.filter("components > 1"), "home", "inner"
    )
    return unresolved.withColumn(
        "settled", expr("component = largest.component")
    ).select(*memberships.columns)


def _count_partitions(condition: Column, similarity: SimilarityConfig) -> Column:
    """Return the number of partitions needed for the nodes in a bucket group that satisfy ``condition``."""
    node_count = count_if(condition)
    ngram_count = F.sum(when(condition, col("size")))
    return least(
        ceil(
            greatest(
                node_count / similarity.part_nodes, ngram_count / similarity.part_grams
            )
        ),
        node_count,
    )


def _assign_partitions(
    memberships: DataFrame, similarity: SimilarityConfig, neighbours_only: bool
) -> DataFrame:
    """Collect each node's partition assignments into ``trips``: one per bucket group, so at most one per band.

    An assignment holds the node's partition (``part``) and the range of partitions to compare it with.
    A group's settled nodes go in its last partitions, which aren't compared with each other.
    """
    settled = col("settled")
    partition_counts = memberships.groupBy("home").agg(
        _count_partitions(~settled, similarity), _count_partitions(settled, similarity)
    )
    partition = expr(
        "if(settled, open_parts + pmod(xxhash64(node), settled_parts), pmod(xxhash64(node), open_parts))"
    )
    start = expr("0L")
    stop = expr("open_parts + if(settled, 0, settled_parts) - 1")
    if neighbours_only:
        start = greatest(start, partition - 1)
        stop = least(stop, partition + 1)
    assignment = struct(
        "home",
        "bands",
        partition.alias("part"),
        start.alias("start"),
        stop.alias("stop"),
    )
    with_counts = lookup_join(
        memberships,
        partition_counts.toDF("home", "open_parts", "settled_parts"),
        "home",
    )
    return with_counts.groupBy("node").agg(collect_list(assignment).alias("trips"))


def _cells(
    docs: DataFrame, travellers: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate each node and its ``grams`` to its cells, keyed by ``home`` and the ``low`` and ``high`` partitions."""
    texts, _ = split_by_key_bitmap(
        docs.select(row_key("text").alias("key"), "text"), travellers, "key"
    )
    ngrams = map_column_values(
        text_bytes(),
        "binary",
        lambda: lambda text: hash_word_ngrams(text, similarity.words).tobytes(),
    )
    return (
        texts.dropDuplicates(["key"])
        .join(travellers, "key")
        .select("node", "copies", "buckets", "trips", ngrams.alias("grams"))
        .select("*", inline("trips"))
        .selectExpr("*", "explode(sequence(start, stop)) AS other")
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .drop("trips", "start", "stop", "other")
    )


def _verify_candidates(cell: pa.Table, threshold: float) -> pa.Table:
    """Verify a cell's candidate pairs by exact Jaccard similarity.

    Returns each linked node with its number of linked rows (``links``) and its minimum connected node (``root``).
    """
    cell = cell.sort_by("node")
    nodes, copies, partition, low, high = columns_to_numpy(
        cell, "node", "copies", "part", "low", "high"
    )
    left, right = np.flatnonzero(partition == low), np.flatnonzero(partition == high)
    adjacency = _build_candidate_mask(cell, left, right)
    if low[0] == high[0]:
        adjacency = np.triu(adjacency, 1)
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    left, right, adjacency = (
        left[row_mask],
        right[column_mask],
        adjacency[row_mask][:, column_mask],
    )
    if adjacency.size:
        ngram_sets = [
            np.frombuffer(ngrams.as_buffer(), np.uint64) for ngrams in cell["grams"]
        ]
        adjacency &= (
            _compute_jaccard_matrix(
                [ngram_sets[node] for node in left],
                [ngram_sets[node] for node in right],
            )
            >= threshold
        )
    link_counts = np.zeros(len(cell), np.int64)
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency
    linked_indices = np.flatnonzero(link_counts)
    roots = _find_roots(len(cell), left, right, adjacency)
    return pa.table(
        {
            "node": nodes[linked_indices],
            "root": nodes[roots[linked_indices]],
            "links": link_counts[linked_indices],
        }
    )


def _build_candidate_mask(
    cell: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that share a bucket and whose first shared bucket belongs to this cell's group."""
    buckets = flatten_lists(cell["buckets"]).reshape(len(cell), -1)
    in_group = np.zeros(buckets.shape, bool)
    in_group[
        np.repeat(np.arange(len(cell)), get_list_lengths(cell["bands"])),
        flatten_lists(cell["bands"]),
    ] = True
    right_buckets = buckets[right]
    candidates = np.zeros((len(left), len(right)), bool)
    for row, node in enumerate(left):
        band_matches = right_buckets == buckets[node]
        first_band = band_matches.argmax(axis=1)
        candidates[row] = (
            in_group[node, first_band] & band_matches[np.arange(len(right)), first_band]
        )
    return candidates


def _compute_jaccard_matrix(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Compute the pairwise Jaccard similarity of the left and right sets using incidence matrix products."""
    postings = [_build_postings(ngram_sets) for ngram_sets in (left, right)]
    common_ngrams = np.intersect1d(
        *(ngrams[find_run_starts(ngrams)] for ngrams, _ in postings), assume_unique=True
    )
    overlap = np.zeros((len(left), len(right)))
    for start in range(0, len(common_ngrams), _NGRAM_BATCH_SIZE):
        chunk = common_ngrams[start : start + _NGRAM_BATCH_SIZE]
        overlap += (
            _build_incidence_matrix(chunk, len(left), *postings[0])
            @ _build_incidence_matrix(chunk, len(right), *postings[1]).T
        )
    return overlap / (
        np.add.outer(
            [len(ngrams) for ngrams in left], [len(ngrams) for ngrams in right]
        )
        - overlap
    )


def _build_postings(ngram_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-grams of all sets and the index of the set that each comes from."""
    ngrams = np.concatenate(ngram_sets)
    order = np.argsort(ngrams)
    return (
        ngrams[order],
        np.repeat(
            np.arange(len(ngram_sets), dtype=np.int32),
            [len(ngram_set) for ngram_set in ngram_sets],
        )[order],
    )


def _build_incidence_matrix(
    chunk: np.ndarray, num_sets: int, ngrams: np.ndarray, set_indices: np.ndarray
) -> np.ndarray:
    """Build a binary matrix whose entry (i, j) is 1 if set i contains n-gram j of ``chunk``."""
    chunk_range = slice(
        np.searchsorted(ngrams, chunk[0]),
        np.searchsorted(ngrams, chunk[-1], side="right"),
    )
    column_indices = np.searchsorted(chunk, ngrams[chunk_range])
    in_chunk = chunk[column_indices] == ngrams[chunk_range]
    matrix = np.zeros((num_sets, len(chunk)), np.float32)
    matrix[set_indices[chunk_range][in_chunk], column_indices[in_chunk]] = 1
    return matrix


def _find_roots(
    count: int, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """For each of the cell's ``count`` nodes, return the minimum node index in its connected component."""
    roots = np.arange(count, dtype=np.int32)
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots.copy()
        roots[left] = np.minimum(
            roots[left],
            np.where(adjacency, roots[right], count).min(axis=1, initial=count),
        )
        roots[right] = np.minimum(
            roots[right],
            np.where(adjacency.T, roots[left], count).min(axis=1, initial=count),
        )
        roots = roots[roots]
    return roots
