"""Near-duplicate detection with SimHash (Charikar, 2002) and deletion-variant signatures.

Fingerprints are split into ``k // 2 + 1`` segments, so any two within Hamming distance ``k`` have a segment that
differs in at most one bit. Each segment is indexed unchanged and with each of its bits as a wildcard. Candidate
pairs are joined on signature and verified against the full distance. Exact duplicates share a fingerprint and are
indexed once. Skewed signatures are excluded from the join, and their fingerprints are split recursively on the
remaining (open) bits.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
)

from loadbay.llm.documents import select_ids_and_bytes
from loadbay.operators.components import connected_components
from loadbay.operators.joins import join_lookup
from loadbay.operators.snapshots import materialize, create_snapshot
from loadbay.runtime import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

HASH_SEED = 42
MAX_DISTANCE = 15
_SHINGLES_PER_COUNT = 2**15
# A signature with this few open bits matches at most a few hundred fingerprints, so it is not split further.
_FEW_BITS = 8


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    skew_threshold: int = 1024,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` as a long, and ``component_id``, the smallest
    id in the document's component, including its own. Other columns are ignored.

    A null or blank text has fingerprint 0, which is matched like any other. Duplicate rows share a component.
    ``component_id`` is null only if every id in the component is null. Each text is held in memory by a single
    task, regardless of length, and empty input returns no rows. ``skew_threshold`` controls the work per task
    and never affects the result.
    """
    fingerprints_df = materialize(
        compute_fingerprints(documents, shingle_words, id_column, text_column)
    )
    edges_df = find_similar_fingerprint_pairs(
        fingerprints_df.select("fingerprint"), max_distance, skew_threshold
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = join_lookup(
        fingerprints_df, components_df, ["fingerprint"], "left"
    ).withColumn("component", coalesce("component", "fingerprint"))
    component_stats_df = members_df.groupBy("component").agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    return join_lookup(
        members_df, component_stats_df.where("size > 1"), ["component"], "left"
    ).select("doc_id", "fingerprint", coalesce("first", "doc_id").alias("component_id"))


def compute_fingerprints(
    documents: DataFrame,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Shingles are weighted by frequency, and a text with fewer than
    ``shingle_words`` words is treated as one shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = b"".join(
                _compute_simhash(text, shingle_words)
                for text in batch["text"].to_pylist()
            )
            fingerprints = np.frombuffer(packed, ">i8").astype(np.int64)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    texts_df = select_ids_and_bytes(documents, id_column, text_column)
    return texts_df.mapInArrow(fingerprint_texts, "doc_id long, fingerprint long")


def find_similar_fingerprint_pairs(
    fingerprints_df: DataFrame, max_distance: int, skew_threshold: int = 1024
) -> DataFrame:
    """Return all pairs (``a``, ``b``) of distinct fingerprints within ``max_distance`` bits. Pairs may repeat.

    The distance bounds the number of neighbors per fingerprint, regardless of the size of its group.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE}")
    # Fingerprints are small but explode into many signatures, so their partitions must not be coalesced.
    distinct_df = (
        fingerprints_df.toDF("fingerprint")
        .distinct()
        .repartition(
            get_shuffle_partitions(fingerprints_df.sparkSession), "fingerprint"
        )
    )
    pending_df = materialize(distinct_df).selectExpr(
        "fingerprint", "0L AS compared", "-1L AS open", f"{max_distance} AS allowed"
    )
    states, pair_dfs = {(-1, max_distance)}, []
    while True:
        masks_by_state = {
            state: _plan_signature_masks(*state) for state in sorted(states)
        }
        signatures_df = _build_signatures(pending_df, masks_by_state)
        counts_df = (
            signatures_df.where(bit_count("open") > _FEW_BITS)
            .groupBy("signature")
            .count()
        )
        skewed_keys = create_snapshot(
            counts_df.where(col("count") > skew_threshold).select("signature")
        )
        non_skewed_df = (
            join_lookup(signatures_df, skewed_keys, ["signature"], "anti")
            if skewed_keys.n_rows
            else signatures_df
        )
        pair_dfs.append(_verify_candidate_pairs(non_skewed_df, max_distance))
        if not skewed_keys.n_rows:
            return reduce(DataFrame.union, pair_dfs)
        pending_df = materialize(
            join_lookup(signatures_df, skewed_keys, ["signature"], "semi")
            .drop("signature", "wildcard")
            .distinct()
        )
        states = {
            (open_bits & ~mask["segment"], allowed_distance - bool(mask["wildcard"]))
            for (open_bits, allowed_distance), masks in masks_by_state.items()
            for mask in masks
        }


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_length = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(shingle_length))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_COUNT)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _plan_signature_masks(
    open_bits: int, allowed_distance: int
) -> list[dict[str, int]]:
    """Return segment and wildcard masks that match any two values within ``allowed_distance`` on the open bits."""
    bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if open_bits & bit
    ]
    n_segments = allowed_distance // 2 + 1
    masks = []
    for segment_index in range(n_segments):
        segment = bits[segment_index::n_segments]
        # With an even distance, the last segment must match exactly if all the others differ in two bits.
        needs_variants = allowed_distance > 2 * segment_index
        wildcards = (0, *segment) if needs_variants else (0,)
        masks += [
            {"segment": sum(segment), "wildcard": wildcard} for wildcard in wildcards
        ]
    return masks


def _build_signatures(
    pending_df: DataFrame,
    masks_by_state: Mapping[tuple[int, int], list[dict[str, int]]],
) -> DataFrame:
    """Explode each fingerprint into one signature per mask of its state. Collisions only add pairs to verify."""
    masks_json = json.dumps(
        {
            f"{open_bits} {allowed_distance}": masks
            for (open_bits, allowed_distance), masks in masks_by_state.items()
        }
    )
    mask_lookup = from_json(
        lit(masks_json), "map<string, array<struct<segment: long, wildcard: long>>>"
    )
    return (
        pending_df.select("*", inline(mask_lookup[expr("concat(open, ' ', allowed)")]))
        .selectExpr(
            "fingerprint",
            "compared | (segment & ~wildcard) AS compared",
            "open & ~segment AS open",
            "allowed - int(wildcard != 0) AS allowed",
            "wildcard",
        )
        .withColumn("signature", expr("xxhash64(compared, fingerprint & compared)"))
    )


def _verify_candidate_pairs(signatures_df: DataFrame, max_distance: int) -> DataFrame:
    """Self-join on signature and keep the pairs within ``max_distance`` bits.

    A wildcard signature only pairs fingerprints that differ in that bit; the rest match on the full segment.
    """
    left_df = signatures_df.where("fingerprint & wildcard = 0").selectExpr(
        "signature", "fingerprint AS a", "wildcard != 0 AS varied"
    )
    right_df = signatures_df.where("fingerprint & wildcard = wildcard").selectExpr(
        "signature", "fingerprint AS b"
    )
    return (
        left_df.join(right_df.hint("merge"), "signature")
        .where(f"(varied OR a < b) AND bit_count(a ^ b) BETWEEN 1 AND {max_distance}")
        .select("a", "b")
    )
