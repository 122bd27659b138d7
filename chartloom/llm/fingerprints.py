"""Document fingerprints: the ``k`` smallest hashes of a text's word shingles.

A bottom-k sketch is a uniform sample of the shingles that is consistent across texts (Broder,
"On the resemblance and containment of documents", 1997). A fingerprint is an ascending array of
63-bit hashes. All estimates are exact when the texts have fewer than ``k`` shingles combined.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.corpus import text_or_empty
from chartloom.llm.tasks import text_chunks
from chartloom.llm.words import sizes_to_bounds, shingle_sets
from chartloom.operators.ranking import top_n

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_HASH_RANGE = float(2**63)


def fingerprint(
    text_col: str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the fingerprint of ``text_col``. The result does not depend on any other column.

    A text with fewer than ``shingle_words`` words is treated as a single shingle. Null, empty and
    blank texts produce an empty fingerprint.
    """

    @F.arrow_udf("array<bigint>")
    def bottom_k(texts: pa.Array) -> pa.Array:
        sketches = [
            (shingles[:k] >> 1).view(np.int64)
            for chunk in text_chunks([pa.record_batch([texts], ["text"])])
            for shingles in shingle_sets(chunk["text"], shingle_words)
        ]
        offsets = sizes_to_bounds([len(sketch) for sketch in sketches])
        return pa.ListArray.from_arrays(offsets, np.concatenate(sketches))

    return bottom_k(text_or_empty(text_col))


def merge(left: Column | str, right: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Merge two fingerprints into the fingerprint of the union of their shingle sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_fingerprints(
    parts: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group ``parts`` by ``keys``, such as a book or source, and merge their ``fingerprint``.

    If the parts overlap by the shingle size minus one word, the result equals the fingerprint of
    the full text. Null keys form their own group, and duplicate parts have no effect. Groups can be
    arbitrarily large because each task emits at most the ``k`` smallest hashes per group.
    """
    hashes = parts.select(F.struct(*keys), F.explode_outer("fingerprint")).toDF(
        "key", "hash"
    )
    smallest = top_n(hashes.distinct(), k, [F.asc_nulls_last("hash")], ["key"])
    merged = smallest.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("fingerprint")
    )
    return merged.select("key.*", "fingerprint")


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate Jaccard similarity from two fingerprints. Return 1 if both are empty."""
    intersection = F.array_intersect(left, right)
    sample_size = F.least(F.size(left) + F.size(right) - F.size(intersection), F.lit(k))
    n_matches = F.size(F.array_intersect(intersection, merge(left, right, k)))
    return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
        n_matches / sample_size
    )


def estimate_containment(
    query: Column | str, target: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles in ``target``. Return 1 for an empty query.

    When the ``target`` sketch is full, only hashes up to its maximum are comparable. If the query
    text is so much smaller that it has no hashes in that range, the result is null.
    """
    max_hash = F.coalesce(F.get(target, k - 1), F.lit(2**63 - 1))
    n_comparable = F.size(F.filter(query, lambda value: value <= max_hash))
    containment = F.try_divide(F.size(F.array_intersect(query, target)), n_comparable)
    return F.when(F.size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(sketch: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about ``k ** -0.5``."""
    estimate = (k - 1) * _HASH_RANGE / (F.get(sketch, k - 1) + 1.0)
    return F.coalesce(estimate, F.size(sketch).cast("double"))


def fingerprint_to_hex(sketch: Column | str) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )
