"""Exact deduplication using polynomial fingerprints that compose across chunks, verified byte for byte."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lagline.llm.documents import split_into_chunks, get_unique_id_texts
from lagline.llm.ragged import Ragged
from lagline.operators.relational import join_statistics, union_all
from lagline.workspace import materialize, releases_scratch

# A Mersenne prime whose residues can be multiplied without overflowing a long, and two of its primitive roots.
MODULUS = 2**31 - 1
BASES = (742938285, 950706376)
CHUNK_BYTES = 2**16
# Above this, a chunk's sum of bytes times powers could overflow.
_MAX_CHUNK_BYTES = 2**24


@releases_scratch
def exact_dedup(
    documents: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = MODULUS,
    copies_per_task: int = 64,
) -> DataFrame:
    """Group documents with identical text, keeping the one with the largest id as each group's canonical document.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size`` and ``kept``. Null text is treated as empty.
    Rows with a null id are dropped, and for duplicate ids only the text that sorts last is used.

    Documents with the same fingerprint are compared chunk by chunk with the canonical document, with about
    ``copies_per_task`` of them per salted join key. Mismatches form a new group and are compared again. The result is
    therefore exact for any ``modulus`` and ``chunk_bytes``, and no task holds an entire group or compares an entire
    long text.
    """
    texts = get_unique_id_texts(documents)
    assignments = _assign_canonical_docs(
        materialize(compute_fingerprints(texts, chunk_bytes, modulus))
    )
    candidates = texts.join(assignments.where("claimants > 1"), "doc_id", "left_semi")
    chunks = materialize(split_into_chunks(candidates, chunk_bytes))
    verified_dfs = []
    while not (
        collisions := materialize(
            _find_hash_collisions(assignments, chunks, copies_per_task)
        )
    ).isEmpty():
        verified_dfs.append(assignments.join(collisions, "doc_id", "left_anti"))
        assignments = _assign_canonical_docs(collisions)
    resolved = union_all([*verified_dfs, assignments])
    with_group_size = join_statistics(
        resolved,
        resolved.groupBy("keep_id").agg(F.count("*").alias("group_size")),
        ["keep_id"],
    )
    return with_group_size.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def compute_fingerprints(
    texts: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Compute each binary text's ``fingerprint``: its length and, for each base B, the sum of ``byte[i] * B**i``.

    Since H(xy) = H(x) + B**len(x) * H(y), the chunks of a long text can be hashed by different tasks. Each hash is
    shifted by its chunk's byte offset, and the results are summed in any order.
    """
    if not (0 < chunk_bytes <= _MAX_CHUNK_BYTES and 1 < modulus <= MODULUS):
        raise ValueError(
            f"Chunks may have up to {_MAX_CHUNK_BYTES} bytes, and the modulus may be up to {MODULUS}"
        )

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _base_powers(chunk_bytes, modulus)
        for batch in batches:
            sums = [
                powers[:, : len(chunk)] @ chunk
                for chunk in Ragged.of(batch["text"]).rows()
            ]
            shifts = [
                [pow(base, start, modulus) for base in BASES]
                for start in batch["start"].to_pylist()
            ]
            offsets = np.arange(len(batch) + 1) * len(BASES)
            hashed = batch.select(["doc_id", "n_bytes"])
            hashed = hashed.append_column(
                "hashes", Ragged(np.ravel(sums) % modulus, offsets).as_lists()
            )
            yield hashed.append_column(
                "shifts", Ragged(np.ravel(shifts), offsets).as_lists()
            )

    is_long = length("text") > chunk_bytes
    short_text_chunks, long_text_chunks = (
        split_into_chunks(texts.where(condition), chunk_bytes)
        for condition in (~is_long, is_long)
    )
    chunks = short_text_chunks.unionByName(
        long_text_chunks.repartition("doc_id", "start")
    )
    hashed = chunks.mapInArrow(
        hash_chunks, "doc_id long, n_bytes int, hashes array<long>, shifts array<long>"
    )
    sums = [
        F.sum(col("hashes")[i] * col("shifts")[i] % modulus) % modulus
        for i in range(len(BASES))
    ]
    return hashed.groupBy("doc_id").agg(
        array(F.max("n_bytes").cast("long"), *sums).alias("fingerprint")
    )


def _base_powers(count: int, modulus: int) -> np.ndarray:
    """Return at least the first ``count`` powers of each base, one row per base."""
    powers = np.ones((len(BASES), 1), np.int64)
    while powers.shape[1] < count:
        multipliers = np.array(
            [[pow(base, powers.shape[1], modulus)] for base in BASES]
        )
        powers = np.hstack((powers, powers * multipliers % modulus))
    return powers


def _assign_canonical_docs(fingerprints: DataFrame) -> DataFrame:
    groups = fingerprints.groupBy("fingerprint").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("claimants")
    )
    return materialize(join_statistics(fingerprints, groups, ["fingerprint"]))


def _find_hash_collisions(
    assignments: DataFrame, chunks: DataFrame, copies_per_task: int
) -> DataFrame:
    """Return the ``doc_id`` and ``fingerprint`` of documents that differ from their canonical document in any chunk."""
    candidate_chunks = chunks.join(assignments.where("claimants > 1"), "doc_id")
    num_salts = ceil(col("claimants") / copies_per_task)
    duplicate_chunks = candidate_chunks.where("doc_id != keep_id").withColumn(
        "salt", pmod(xxhash64("doc_id"), num_salts)
    )
    canonical_chunks = candidate_chunks.where("doc_id = keep_id").select(
        "keep_id",
        "start",
        col("text").alias("original"),
        explode(sequence(lit(0), num_salts - 1)).alias("salt"),
    )
    chunk_pairs = duplicate_chunks.join(canonical_chunks, ["keep_id", "start", "salt"])
    return (
        chunk_pairs.where("text != original").select("doc_id", "fingerprint").distinct()
    )
