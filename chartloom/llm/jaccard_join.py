"""A self-join of documents on the Jaccard similarity of their word shingles.

Texts are first deduplicated by shingle set. Texts that share a MinHash band become candidate pairs.
Their signatures are compared in rounds, and a pair is pruned once the posterior probability that it
meets the threshold falls below a tolerance. The remaining pairs are verified exactly
(BayesLSH-Lite, Satuluri and Parthasarathy, 2012).

Document pairs are never materialized as rows. Candidates are partitioned into blocks of bounded
size, and each task compares two blocks that share a band and emits one row per text. This spreads
a very large group of near duplicates across many tasks while still counting every link.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.corpus import (
    broadcast_if_small,
    select_texts_with_id,
    materialize_and_clean_shuffles,
    exclude_doc_ids,
)
from chartloom.llm.tasks import map_texts
from chartloom.llm.words import (
    argsort_hashes,
    hash_rows,
    mix64,
    run_start_mask,
    shingle_sets,
)
from chartloom.operators.combine import union_by_name, with_group_aggregates
from chartloom.operators.graph import connected_components, label_components
from chartloom.operators.ranking import first_row_per_key

# Target number of shingles per block, and the minimum each text counts toward that target.
BLOCK_SHINGLES, _LEAST_SHINGLES = 400_000, 800
# For groups with up to this many blocks, an all-pairs comparison costs no more than two passes.
_SMALL_GROUP_BLOCKS = 4
# Placeholder class hash for texts whose class is not yet known.
_UNKNOWN_CLASS = 0
_HASHES_PER_PRUNING_ROUND = 32
_SHINGLES_PER_CHUNK = 2_048
_LINKS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "leader", "n_links")]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold for linking texts and the LSH parameters that control recall.

    A pair exactly at the threshold shares no band with probability
    ``(1 - threshold ** band_values) ** n_bands``, which is 3 in a million by default. Reduce
    ``band_values`` when using a lower threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-9

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1.")

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return P(similarity >= threshold) given the observed matches and a uniform prior.

        The posterior is a beta distribution, whose tail equals this binomial sum.
        """
        n, p = n_compared + 1, self.threshold
        return sum(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n_matches + 1)
        )

    def looks(self) -> list[tuple[slice, int]]:
        """Return the signature slice and minimum cumulative match count for each pruning round."""
        n_hashes = self.n_bands * self.band_values
        schedule = []
        for start in range(0, n_hashes, _HASHES_PER_PRUNING_ROUND):
            end = min(start + _HASHES_PER_PRUNING_ROUND, n_hashes)
            passing_counts = (
                k for k in range(end) if self.posterior(k, end) >= self.tolerance
            )
            schedule.append((slice(start, end), next(passing_counts, end)))
        return schedule


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _min_hashes(sets: list[np.ndarray], similarity: SimilarityConfig) -> np.ndarray:
    """Compute the MinHash signature of each shingle set using 32-bit permutations."""
    seeds = np.arange(
        1, similarity.n_bands * similarity.band_values + 1, dtype=np.uint64
    )
    multipliers = mix64(seeds).astype(np.uint32) | 1
    signatures = np.full((len(sets), len(multipliers)), 2**32 - 1, np.uint32)
    for signature, shingles in zip(signatures, sets, strict=True):
        hashes32 = shingles.astype(np.uint32) | 1
        for start in range(0, len(hashes32), _SHINGLES_PER_CHUNK):
            permuted = (
                multipliers[:, None] * hashes32[start : start + _SHINGLES_PER_CHUNK]
            )
            np.minimum(signature, permuted.min(1), out=signature)
    return signatures


def _band_hashes(min_hashes: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
    values = mix64(min_hashes.astype(np.uint64)).reshape(-1, similarity.band_values)
    return hash_rows(list(values.T)).view(np.int64).reshape(len(min_hashes), -1)


def _compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> list:
    sets = shingle_sets(texts, similarity.shingle_words)
    bands = _band_hashes(_min_hashes(sets, similarity), similarity)
    return [list(map(_digest, sets)), list(map(len, sets)), list(bands)]


def prune_candidate_pairs(
    min_hashes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    rounds: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of ``min_hashes`` row indices that pass every pruning round."""
    n_matches = np.zeros(len(left), np.int64)
    for hash_slice, min_matches in rounds:
        n_matches += (
            min_hashes[left, hash_slice] == min_hashes[right, hash_slice]
        ).sum(1)
        is_candidate = n_matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        n_matches = n_matches[is_candidate]
    return left, right


def _incidence_matrix_chunks(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield column chunks of the set-by-shingle incidence matrix, for shingles in multiple sets."""
    shingles = np.concatenate(sets)
    order = argsort_hashes(shingles)
    row_idx = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    row_idx = row_idx[is_shared]
    col_idx = np.cumsum(is_run_start[is_shared]) - 1
    for start in range(0, col_idx[-1] + 1 if len(col_idx) else 0, _SHINGLES_PER_CHUNK):
        cells = slice(*col_idx.searchsorted([start, start + _SHINGLES_PER_CHUNK]))
        chunk = np.zeros((len(sets), col_idx[cells][-1] - start + 1), np.float32)
        chunk[row_idx[cells], col_idx[cells] - start] = 1
        yield chunk


def _jaccard(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity of the given pairs of sets."""
    set_indices, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    intersections = np.zeros((len(set_indices), len(set_indices)))
    for chunk in _incidence_matrix_chunks([sets[i] for i in set_indices]):
        intersections += chunk @ chunk.T
    n_shared = intersections[tuple(inverse.reshape(2, -1))]
    sizes = np.array(list(map(len, sets)))
    return n_shared / (sizes[left] + sizes[right] - n_shared)


def _compare_blocks(
    similarity: SimilarityConfig, rounds: list, rows: pa.Table
) -> pa.Table:
    """Return the local component leader and link count of each linked text in a block pair."""
    sets = shingle_sets(rows["text"].combine_chunks(), similarity.shingle_words)
    # Deduplicate by doc_id, keeping a row whose text matches the precomputed digest.
    id_digests = zip(
        rows["doc_id"].to_pylist(), rows["digest"].to_pylist(), strict=True
    )
    index_by_id = {
        doc_id: i
        for i, (doc_id, digest) in enumerate(id_digests)
        if _digest(sets[i]) == digest
    }
    indices = list(index_by_id.values())
    sets = [sets[i] for i in indices]
    doc_ids, copies, is_right = (
        rows[name].to_numpy()[indices] for name in ("doc_id", "copies", "side")
    )

    min_hashes = _min_hashes(sets, similarity)
    left_rows = np.flatnonzero(~is_right)
    right_rows = np.flatnonzero(is_right) if is_right.any() else left_rows
    candidates = np.zeros((len(left_rows), len(right_rows)), bool)
    for band in _band_hashes(min_hashes, similarity).T:
        candidates |= band[left_rows, None] == band[right_rows]
    left, right = np.nonzero(candidates if is_right.any() else np.triu(candidates, 1))
    left, right = prune_candidate_pairs(
        min_hashes, left_rows[left], right_rows[right], rounds
    )
    if len(left):
        is_similar = _jaccard(sets, left, right) >= similarity.threshold
        left, right = left[is_similar], right[is_similar]

    n_links = np.zeros(len(sets), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    leaders = doc_ids[label_components(left, right, len(sets))]
    return pa.table(
        [column[n_links > 0] for column in (doc_ids, leaders, n_links)],
        schema=_LINKS_SCHEMA,
    )


def _deduplicate_texts(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-document digests, and each digest's lowest id, ``copies``, size and ``bands``."""
    schema = "digest binary, n_shingles bigint, bands array<bigint>"
    min_signature = F.min(F.struct("digest", "n_shingles", "bands")).alias("summary")
    signatures = map_texts(texts, partial(_compute_signatures, similarity), schema)
    signatures = materialize_and_clean_shuffles(
        signatures.groupBy("doc_id").agg(min_signature).select("doc_id", "summary.*")
    )
    unique_docs = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("n_shingles", "bands")),
    )
    return signatures.select("doc_id", "digest"), materialize_and_clean_shuffles(
        unique_docs
    )


def _find_candidates(unique_docs: DataFrame) -> DataFrame:
    """Return texts that share a band, their shared ``bands`` and the lowest id in any (``home``)."""
    doc_bands = unique_docs.select("doc_id", F.explode("bands").alias("band"))
    band_stats = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("home"), F.count("*").alias("n")
    )
    # Materialize first: Spark cannot split a skewed join if the other side is an aggregation.
    shared_bands = materialize_and_clean_shuffles(
        band_stats.filter(F.col("n") > 1).drop("n")
    )
    candidates = (
        doc_bands.join(broadcast_if_small(shared_bands), "band")
        .groupBy("doc_id")
        .agg(F.min("home").alias("home"), F.collect_list("band").alias("bands"))
    )
    unknown_class = F.lit(_UNKNOWN_CLASS).cast("bigint")
    return materialize_and_clean_shuffles(
        candidates.join(unique_docs.drop("bands"), "doc_id").withColumn(
            "known", unknown_class
        )
    )


def _comparison_cost() -> Column:
    return F.greatest("n_shingles", F.lit(_LEAST_SHINGLES))


def _assign_blocks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each ``group`` of similar texts into blocks of about ``block_shingles``."""
    grouped = candidates.withColumn("group", F.xxhash64("home", "known"))
    n_blocks = F.ceil(F.sum(_comparison_cost()) / block_shingles).alias("n_blocks")
    return (
        with_group_aggregates(grouped, ["group"], n_blocks)
        .withColumn("slot", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
        .withColumn("block", F.xxhash64("group", "slot"))
    )


def _with_partner_blocks(doc_blocks: DataFrame) -> DataFrame:
    """Return one row per text and ``partner`` block in which it has a candidate, including its own.

    Blocks in the same ``known`` class need no comparison. Each block is joined to the classes in a
    band before being joined to their blocks, so same-class pairs are never generated.
    """
    doc_bands = doc_blocks.select(F.explode("bands").alias("band"), "known", "block")
    band_blocks = materialize_and_clean_shuffles(
        doc_bands.groupBy("band", "known", "block").agg(F.count("*").alias("n"))
    )
    partners = band_blocks.drop("n").toDF("band", "other", "partner")
    block_pairs = (
        band_blocks.join(partners.drop("partner").distinct(), "band")
        .filter((F.col("known") == _UNKNOWN_CLASS) | (F.col("known") != F.col("other")))
        .join(partners, ["band", "other"])
        .filter((F.col("block") != F.col("partner")) | (F.col("n") > 1))
        .groupBy("block", "partner")
        .agg(F.collect_list("band").alias("common"))
    )
    return doc_blocks.join(block_pairs, "block").filter(
        F.arrays_overlap("bands", "common")
    )


def _with_adjacent_blocks(doc_blocks: DataFrame) -> DataFrame:
    """Pair each text with the previous and next block in its group as ``partner``."""
    slot = F.col("slot")
    adjacent_slot = F.col("beside")
    return (
        doc_blocks.withColumn("beside", F.explode(F.array(slot - 1, slot + 1)))
        .filter((adjacent_slot >= 0) & (adjacent_slot < F.col("n_blocks")))
        .withColumn("partner", F.xxhash64("group", adjacent_slot))
    )


def _links(
    texts: DataFrame, partnered: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run :func:`_compare_blocks` on each (``block``, ``partner``) pair and materialize the links."""
    rounds = similarity.looks()

    def compare(rows: pa.Table) -> pa.Table:
        return _compare_blocks(similarity, rounds, rows)

    assignments = partnered.select(
        F.xxhash64(F.least("block", "partner"), F.greatest("block", "partner")).alias(
            "pair"
        ),
        (F.col("block") > F.col("partner")).alias("side"),
        *("doc_id", "digest", "copies"),
    )
    texts_by_pair = texts.join(
        broadcast_if_small(materialize_and_clean_shuffles(assignments)), "doc_id"
    ).groupBy("pair")
    return materialize_and_clean_shuffles(
        texts_by_pair.applyInArrow(
            compare, "doc_id bigint, leader bigint, n_links bigint"
        )
    )


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``doc_id`` with its ``component`` (lowest id) and component ``size``."""
    nodes = links.select(F.col("doc_id").alias("node")).distinct()
    components = connected_components(
        nodes, links.select("doc_id", "leader").toDF("src", "dst")
    )
    return components.withColumnRenamed("node", "doc_id")


def _assign_document_classes(
    digests: DataFrame, unique_docs: DataFrame, links: DataFrame
) -> DataFrame:
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_others"))
    classes = unique_docs.join(
        link_counts.join(_find_connected_components(links), "doc_id"), "doc_id", "left"
    ).select(
        "digest",
        F.coalesce("component", "doc_id").alias("class_id"),
        (F.coalesce("n_others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return digests.join(classes, "digest").select("doc_id", "class_id", "n_links")


def jaccard_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents by Jaccard similarity, returning ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact
    duplicates. Each connected component of linked documents is a class, identified by its lowest
    id. Shingles are compared by 64-bit hash, without normalizing case or punctuation.

    Texts shorter than one shingle, including empty texts, link only to texts with the same words.
    Rows with a null id are dropped. Rows that share an id are treated as one document; if their
    texts differ, one is chosen deterministically.
    """
    texts = select_texts_with_id(docs)
    digests, unique_docs = _deduplicate_texts(texts, similarity)
    doc_blocks = _assign_blocks(_find_candidates(unique_docs), block_shingles)
    return _assign_document_classes(
        digests,
        unique_docs,
        _links(texts, _with_partner_blocks(doc_blocks), similarity),
    )


def duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the same ``doc_id`` and ``class_id`` as :func:`jaccard_classes`, without link counts.

    In large groups, a first pass compares only adjacent blocks, which connects most near
    duplicates. These are not compared with each other again, so their cost is linear rather than
    quadratic. All other candidate pairs are still checked.
    """
    texts = select_texts_with_id(docs)
    digests, unique_docs = _deduplicate_texts(texts, similarity)
    candidates = _find_candidates(unique_docs)
    doc_blocks = _assign_blocks(candidates, block_shingles)
    link_dfs = []
    large_groups = doc_blocks.filter(F.col("n_blocks") > _SMALL_GROUP_BLOCKS)
    if not large_groups.isEmpty():
        link_dfs.append(_links(texts, _with_adjacent_blocks(large_groups), similarity))
        is_large_component = F.col("size") * _comparison_cost() >= block_shingles
        known_class = F.when(is_large_component, F.xxhash64("component")).otherwise(
            _UNKNOWN_CLASS
        )
        with_components = candidates.join(
            _find_connected_components(link_dfs[0]), "doc_id", "left"
        )
        doc_blocks = _assign_blocks(
            materialize_and_clean_shuffles(
                with_components.withColumn("known", known_class)
            ),
            block_shingles,
        )
    link_dfs.append(_links(texts, _with_partner_blocks(doc_blocks), similarity))
    return _assign_document_classes(
        digests, unique_docs, union_by_name(*link_dfs)
    ).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the lowest id per :func:`duplicate_classes` class, preserving all columns.

    Rows with a null id cannot be compared and are dropped.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicates = duplicate_classes(docs, similarity).filter(
        F.col("doc_id") != F.col("class_id")
    )
    deduplicated = exclude_doc_ids(docs, duplicates)
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return deduplicated
    row_structs = deduplicated.select("doc_id", F.struct("*").alias("row"))
    return first_row_per_key(row_structs, ["doc_id"], [F.to_json("row")]).select(
        "row.*"
    )
