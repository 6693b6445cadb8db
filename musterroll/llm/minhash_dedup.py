"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates (Broder, 1997).

1. Index each distinct shingle set by the (coordinate, value) pairs of its signature, and compute posting list lengths.
2. Apply prefix filtering. A signature's prefix is its posting lists without the longest ``threshold - 1``, so any two
   signatures that reach the collision threshold share a list in their prefixes. Most documents share too few lists to
   have a prefix and are pruned here.
3. Merge posting lists with the same minimum document ID into one block, so near-duplicates are compared a few times
   rather than once per list. Within each tile of a block, count collisions by merging posting lists and verify the
   candidates against the full shingle sets.
4. Split oversized blocks into chunks and first compare each chunk with the block's lowest-ID document. Only members
   still outside the block's largest group are then compared with all chunks, which keeps the cost of a large cluster
   of near-duplicates linear in its size.

Each tile emits one edge per merged group rather than all pairs. Shingles are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from musterroll.llm.documents import filter_documents, row_key, text_or_empty
from musterroll.llm.minhash_lists import MinHash, merge_groups
from musterroll.llm.word_hashes import build_shingle_sets
from musterroll.llm.workers import map_bounded_batches
from musterroll.scale.graphs import connected_components
from musterroll.scale.sieve import BloomFilter, bloom_filtered_lookup
from musterroll.scale.skew import lookup
from musterroll.scale.staging import freeing_shuffles, staged, staged_and_measured

# Approximate chunk size in documents or shingles, whichever limit is reached first. A tile holds one or two chunks.
CHUNK_DOCUMENTS = 1000
CHUNK_SHINGLES = 400_000


def find_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in the connected component) and ``kept``.

    ASCII letters are lowercased and texts are never truncated. A text shorter than the shingle width forms a single
    shingle. A text that is null or has no words has no shingles, matches nothing and is kept. The similarity threshold
    is inclusive. Rows with the same ID are treated as one document with the union of their matches. Rows with a null ID
    have no component and are kept. Extra columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    with freeing_shuffles(docs.sparkSession):
        signatures = staged(_compute_signatures(texts, minhash), "signatures")
        shingle_sets, duplicate_edges = _deduplicate_sets(
            signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        )
        members = staged(_assign_to_blocks(shingle_sets, minhash), "blocks")
        edges = _find_spanning_edges(
            BloomFilter(members.select("doc_id")).hits(texts), members, minhash
        )
        components = connected_components(edges.unionByName(duplicate_edges))
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    canonical_ids = lookup(components, min_ids, "component").select(
        col("node").alias("doc_id"), "smallest"
    )
    component_id = coalesce("smallest", "doc_id")
    result_cols = component_id.alias("component_id"), component_id.eqNullSafe(
        col("doc_id")
    ).alias("kept")
    return signatures.join(canonical_ids, "doc_id", "left").select(
        "doc_id", "n_shingles", *result_cols
    )


def drop_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by ``find_duplicates`` with all their columns, deduplicated by ID and text."""
    duplicates = (
        find_duplicates(docs, minhash)
        .filter(~col("kept"))
        .select("doc_id", "kept")
        .distinct()
    )
    keep_flags = docs.select("doc_id", *row_key()).join(duplicates, "doc_id", "left")
    return filter_documents(docs, keep_flags.fillna({"kept": True}))


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = build_shingle_sets(batch["text"], minhash.width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        [
                            blake2b(shingles, digest_size=16).digest()
                            for shingles in shingle_sets
                        ],
                        pa.binary(),
                    ),
                    "signature": pa.array(
                        map(minhash.signature, shingle_sets), pa.list_(pa.int64())
                    ),
                }
            )

    return map_bounded_batches(
        texts,
        compute_batch_signatures,
        "doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>",
    )


def _deduplicate_sets(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each distinct shingle set with its minimum ID, and edges from that ID (``a``) to duplicates (``b``)."""
    set_aggs = (any_value(name).alias(name) for name in ("n_shingles", "signature"))
    shingle_sets = signed.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders"), *set_aggs
    )
    shingle_sets = staged(shingle_sets, "sets")
    duplicated_sets = shingle_sets.filter(col("holders") > 1).select(
        "digest", col("doc_id").alias("a")
    )
    edges = lookup(
        signed.select(col("doc_id").alias("b"), "digest"),
        duplicated_sets,
        "digest",
        "inner",
        rare=True,
    )
    return shingle_sets, edges.filter("a < b").select("a", "b")


def _assign_to_blocks(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign each document to the blocks of its prefix posting lists, as ``doc_id``, ``block`` and ``n_shingles``."""
    postings = shingle_sets.select("doc_id", explode("signature").alias("key"))
    list_stats = postings.groupBy("key").agg(
        count("*").alias("length"), F.min("doc_id").alias("block")
    )
    shared_postings = bloom_filtered_lookup(
        postings, list_stats.filter(col("length") > 1), "key"
    )
    length_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("length"), "key")
    )
    prefixes = shared_postings.withColumn("place", length_rank).filter(
        col("place") >= minhash.least_collisions
    )
    shingle_counts = shingle_sets.groupBy("doc_id").agg(
        F.sum("n_shingles").alias("n_shingles")
    )
    return prefixes.select("doc_id", "block").distinct().join(shingle_counts, "doc_id")


def _find_spanning_edges(
    texts: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same connected components as all matching pairs within the blocks."""
    doc_id = col("doc_id")
    n_chunks = col("chunks")
    blocks = members.groupBy("block").agg(
        F.min(doc_id).alias("least"),
        F.max(doc_id).alias("most"),
        _count_chunks("chunks"),
    )
    blocks, n_oversized = staged_and_measured(
        blocks.filter("least < most"), "block-sizes", count_if(n_chunks > 1)
    )
    members = lookup(members, blocks, "block", "inner")
    tiles = when(doc_id == col("least"), sequence(lit(0), n_chunks - 1)).otherwise(
        array(_assign_chunk(n_chunks))
    )
    assignments = members.select(
        doc_id, "block", explode(tiles).alias("tile"), doc_id.alias("group")
    )
    edges = _merge_in_tiles(texts, assignments.withColumn("chunk", lit(0)), minhash)
    if not n_oversized:
        return edges

    groups = connected_components(edges).toDF("doc_id", "group")
    members = (
        members.filter(n_chunks > 1)
        .select(doc_id, "block", "n_shingles")
        .join(groups, "doc_id", "left")
    )
    members = staged(members.withColumn("group", coalesce("group", doc_id)), "crowds")
    assignments, n_assignments = staged_and_measured(
        _assign_unmerged_to_tiles(members), "seats", count("*")
    )
    return (
        edges.unionByName(_merge_in_tiles(texts, assignments, minhash))
        if n_assignments
        else edges
    )


def _assign_unmerged_to_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so that each member outside its block's largest group is compared with every other block member.

    These unmerged members are hashed into the first chunks, each of which is paired with itself and every later chunk.
    """
    group_sizes = members.groupBy("block", "group").count()
    largest_groups = group_sizes.groupBy("block").agg(
        F.max(struct("count", "group"))["group"].alias("largest")
    )
    is_unmerged = col("group") != col("largest")
    unmerged_chunks = col("first")
    merged_chunks = col("rest")
    blocks = lookup(members, largest_groups, "block", "inner", rare=True).groupBy(
        "block", "largest"
    )
    blocks = blocks.agg(
        _count_chunks("first", is_unmerged), _count_chunks("rest", ~is_unmerged)
    ).filter(unmerged_chunks > 0)

    chunk = col("chunk")
    other_chunk = col("other")
    return (
        lookup(members, blocks, "block", "inner", rare=True)
        .withColumn(
            "chunk",
            when(is_unmerged, _assign_chunk(unmerged_chunks)).otherwise(
                unmerged_chunks + _assign_chunk(merged_chunks)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    when(is_unmerged, unmerged_chunks + merged_chunks).otherwise(
                        unmerged_chunks
                    )
                    - 1,
                )
            ),
        )
        .withColumn(
            "tile",
            least(chunk, other_chunk) * (unmerged_chunks + merged_chunks)
            + greatest(chunk, other_chunk),
        )
        .select("doc_id", "block", "tile", "group", "chunk")
    )


def _count_chunks(name: str, condition: Column | bool = True) -> Column:
    """Return an aggregate for the number of chunks needed by members matching ``condition``, at most one per member."""
    n_docs = count_if(lit(condition))
    n_shingles = F.sum(when(lit(condition), col("n_shingles")))
    n_chunks = ceil(greatest(n_docs / CHUNK_DOCUMENTS, n_shingles / CHUNK_SHINGLES))
    return least(n_chunks, n_docs).alias(name)


def _assign_chunk(n_chunks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_chunks)


def _merge_in_tiles(
    texts: DataFrame, assignments: DataFrame, minhash: MinHash
) -> DataFrame:
    """Join texts to their tiles and emit an edge between each ``group`` and the lowest group ID it is merged with."""
    key_cols = ["block", "tile", "chunk", "group"]

    def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            shingle_sets = build_shingle_sets(batch["text"], minhash.width)
            rows = zip(
                *(batch[name].to_pylist() for name in key_cols),
                shingle_sets,
                strict=True,
            )
            yield from (row for row in rows if len(row[-1]))

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, tile_rows in groupby(iter_shingled_rows(batches), itemgetter(0, 1)):
            _, _, chunk_ids, group_ids, shingle_sets = zip(*tile_rows, strict=True)
            merged_ids = merge_groups(
                shingle_sets, np.array(group_ids), np.array(chunk_ids), minhash
            ).tolist()
            yield from {
                (new, old)
                for new, old in zip(merged_ids, group_ids, strict=True)
                if new != old
            }

    def build_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in batched(iter_edges(batches), 4096):
            yield pa.record_batch(list(np.array(edges).T), ["a", "b"])

    tiled_texts = (
        texts.join(assignments, "doc_id")
        .select(*key_cols, "text")
        .repartition("block", "tile")
        .sortWithinPartitions(*key_cols)
    )
    return staged(
        map_bounded_batches(
            tiled_texts, build_edge_batches, "a bigint, b bigint"
        ).distinct(),
        "links",
    )
