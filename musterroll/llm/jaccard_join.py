"""Near-duplicate detection using an exact self-join on the Jaccard similarity of word shingles.

Documents are compared in tiles of bounded size, first by bitmap signatures and then by intersecting sorted arrays
(Sandes, Teodoro and Melo, 2020). Tiling entire size bands would take quadratic time in the corpus size, so each band is
first split into blocks such that every matching pair shares a block:

1. Shingles are ordered from rare to common using a frequency sketch of the corpus. Matching documents share a shingle
   in a prefix of that order (Xiao, Wang, Lin and Yu, 2008), so each prefix shingle and size band forms a blocking key.
2. A hub document is selected for each key, first within each input batch and then across batches, so even a hot key is
   shuffled only once per batch. A hub's block consists of all documents assigned to it through any key.
3. A block is a single tile unless it is oversized, in which case it is split into small tiles that each include the
   hub. Members not connected to the hub in their tile (``loose``) are then compared with all other members, chunk by
   chunk. A large cluster of duplicates leaves no such members, so its cost is linear in its size.
4. Blocks are tiled twice: first using only signatures, which are a tenth the size of the texts, and then using the
   texts of the members that still have a candidate match.

Shingles are identified by 64-bit hashes. Nothing else is approximate: the sketch only affects performance.
"""

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from musterroll.llm import jaccard_tiles
from musterroll.llm.documents import filter_documents, row_key, text_or_empty
from musterroll.llm.jaccard_tiles import SimilarityConfig, Tile
from musterroll.llm.word_hashes import build_shingle_sets
from musterroll.llm.workers import (
    distributed_bincount,
    map_bounded_batches,
    text_function,
)
from musterroll.scale.graphs import connected_components
from musterroll.scale.sieve import BloomFilter, bloom_filtered_lookup
from musterroll.scale.skew import lookup
from musterroll.scale.staging import freeing_shuffles, staged, staged_and_measured

# Target documents per chunk, reduced if they would exceed the memory budget. A tile holds at most two chunks.
CHUNK_DOCUMENTS = 1000
CHUNK_BYTES = 16 << 20
# The initial tiles of an oversized block are small, since comparisons not involving the hub may have to be repeated.
FIRST_TILE_DOCUMENTS = 64


class _Payload(NamedTuple):
    """The document representation shuffled to tiles, and its memory footprint once loaded."""

    column: str
    read: Callable[[pa.Array, SimilarityConfig], list[jaccard_tiles.TileMember]]
    bytes_per_shingle: int


_SIGNATURE_PAYLOAD = _Payload("signature", jaccard_tiles.members_from_signatures, 1)
_TEXT_PAYLOAD = _Payload("text", jaccard_tiles.members_from_texts, 16)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    Matching is case-insensitive for A-Z, and the threshold is inclusive. A text shorter than the shingle width forms a
    single shingle. A text that is null or has no words has no shingles and matches nothing. Rows with the same id are
    treated as one document with the union of their matches. A row with a null id matches nothing and has no component.
    Other columns are ignored, and empty input gives empty output. Long texts are compared in full.
    """
    texts = _select_texts(docs)
    with freeing_shuffles(docs.sparkSession):
        sizes, blocks = _compute_sizes_and_blocks(texts, similarity)
        texts = BloomFilter(blocks.select("doc_id")).hits(texts)
        components = connected_components(
            _find_spanning_edges(texts, _TEXT_PAYLOAD, blocks, sizes, similarity)
            .select("a", "b")
            .distinct()
        )
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    labels = lookup(components, min_ids, "component").select(
        col("node").alias("doc_id"), "smallest"
    )
    component_id = coalesce("smallest", "doc_id").alias("component_id")
    return sizes.join(labels, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows whose id is null or the smallest in their component, with all columns.

    Rows with the same id and text are deduplicated.
    """
    components = find_near_duplicates(docs, similarity)
    duplicates = (
        components.where(col("doc_id") != col("component_id"))
        .select("doc_id", "component_id")
        .distinct()
    )
    decisions = docs.select("doc_id", *row_key()).join(duplicates, "doc_id", "left")
    return filter_documents(
        docs, decisions.withColumn("kept", col("component_id").isNull())
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the matching pairs of ids ``a`` and ``b``, where ``a < b``, with their ``jaccard`` similarity.

    Documents with identical shingle sets are paired only with the smallest id among them, which represents them in all
    other pairs. Even so, n distinct but mutually similar texts produce O(n^2) pairs, so use ``find_near_duplicates`` if
    clusters are sufficient. Rows with a null id or no words are excluded, and each pair appears once.
    """

    def hash_shingle_sets(batch_texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(batch_texts, similarity.width)
        return pa.array(
            [sha256(shingles).digest() if len(shingles) else None for shingles in sets],
            pa.binary(),
        )

    texts = _select_texts(docs)
    doc_id = col("doc_id")
    digest = text_function(docs.sparkSession, hash_shingle_sets, "binary")(
        "text"
    ).alias("digest")
    digests = staged(texts.select("doc_id", *row_key(), digest), "set-digests").dropna()
    members = lookup(
        digests,
        digests.groupBy("digest").agg(F.min(doc_id).alias("a")),
        "digest",
        "inner",
    )
    identical_pairs = members.select("a", doc_id.alias("b"), lit(1.0).alias("jaccard"))
    texts = staged(
        filter_documents(texts, members.withColumn("kept", doc_id == col("a"))),
        "distinct-sets",
    )

    def emit_pairs(rows: list[dict], tile: Tile) -> Iterator[dict]:
        for i, j, jaccard in tile.links():
            a, b = sorted((rows[i]["doc_id"], rows[j]["doc_id"]))
            yield {"a": a, "b": b, "jaccard": jaccard}

    sizes, blocks = _compute_sizes_and_blocks(texts, similarity)
    num_chunks = coalesce("chunks", lit(2))
    blocks = lookup(
        blocks.select("doc_id", "hub"),
        _find_oversized_blocks(blocks, sizes, _TEXT_PAYLOAD),
        "hub",
    )
    assignments = _assign_to_tiles(blocks, _assign_chunk(num_chunks), num_chunks)
    pairs = _apply_per_tile(
        texts.join(assignments, "doc_id"),
        _TEXT_PAYLOAD,
        similarity,
        emit_pairs,
        "a bigint, b bigint, jaccard double",
    )
    return (
        identical_pairs.unionByName(pairs)
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.max("jaccard").alias("jaccard"))
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def _compute_sizes_and_blocks(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_shingles`` for each row, and the blocks of candidate documents that pass the signature filter."""
    postings = _build_postings(texts, similarity)
    signatures = postings.where(col("n_shingles").isNotNull())
    sizes = staged(signatures.select("doc_id", "n_shingles"), "sizes")
    candidate_edges = _find_spanning_edges(
        signatures,
        _SIGNATURE_PAYLOAD,
        staged(_blocks(postings), "blocks"),
        sizes,
        similarity,
    )
    members = candidate_edges.select(
        "hub", explode(array("a", "b")).alias("doc_id")
    ).distinct()
    return sizes, staged(_drop_covered_blocks(staged(members, "blocks")), "blocks")


def _build_postings(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def get_sketch_cells(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return map(
            jaccard_tiles.sketch_cells,
            build_shingle_sets(batch["text"], similarity.width),
        )

    counts = distributed_bincount(
        texts.select("text"), get_sketch_cells, 1 << jaccard_tiles.SKETCH_BITS
    )
    ranks = np.unique(counts).searchsorted(counts)
    broadcast_ranks = texts.sparkSession.sparkContext.broadcast(
        ranks.clip(max=0xFFFF).astype(np.uint16)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = build_shingle_sets(batch["text"], similarity.width)
            yield from jaccard_tiles.postings(
                batch["doc_id"], sets, broadcast_ranks.value, similarity
            ).to_batches()

    schema = ", ".join(map(" ".join, jaccard_tiles.POSTING_COLUMNS.items()))
    return staged(map_bounded_batches(texts, emit_postings, schema), "postings")


def _blocks(postings: DataFrame) -> DataFrame:
    """Return one (``hub``, ``doc_id``) row per block member. Documents that share no blocking key are omitted."""
    key_postings = postings.where(col("key").isNotNull()).select(
        "doc_id", "key", "home", "shared"
    )
    hub = F.min(when(col("home"), col("doc_id")))
    min_doc_count = F.sum(col("shared").cast("int") + 1)
    hubs = (
        key_postings.groupBy("key")
        .agg(when(min_doc_count > 1, hub).alias("hub"))
        .dropna()
    )
    representatives = (
        bloom_filtered_lookup(key_postings, hubs, "key")
        .where(col("shared") | (col("hub") != col("doc_id")))
        .groupBy("hub", "doc_id")
        .agg(bool_or("shared").alias("shared"))
    )
    followers = postings.where(col("follower").isNotNull()).select(
        "doc_id", lit(True).alias("shared"), "follower"
    )
    members = representatives.join(followers, ["doc_id", "shared"], "left")
    return (
        members.select(
            "hub", explode(array("hub", "doc_id", "follower")).alias("doc_id")
        )
        .dropna()
        .distinct()
    )


def _drop_covered_blocks(blocks: DataFrame) -> DataFrame:
    """Drop redundant blocks, and make the smallest member id of each remaining block its hub.

    A block is redundant if all its members have the same minimum hub and that hub belongs to another block.
    """
    min_hub = col("first")
    is_covered = (F.min(min_hub) == F.max(min_hub)) & (F.min(min_hub) != col("hub"))
    uncovered = (
        blocks.withColumn("first", F.min("hub").over(Window.partitionBy("doc_id")))
        .groupBy("hub")
        .agg(F.min("doc_id").alias("member"), is_covered.alias("covered"))
        .where(~col("covered"))
    )
    return (
        lookup(blocks.select("doc_id", "hub"), uncovered, "hub", "inner")
        .selectExpr("member hub", "doc_id")
        .distinct()
    )


def _find_spanning_edges(
    rows: DataFrame,
    payload: _Payload,
    blocks: DataFrame,
    sizes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the connected components of each ``hub``, at most one per tile member."""

    def add_roots(tile_rows: list[dict], tile: Tile) -> Iterator[dict]:
        return (
            row | {"root": tile_rows[root]["doc_id"]}
            for row, root in zip(tile_rows, tile.roots(), strict=True)
        )

    def cluster_tiles(tiled_docs: DataFrame) -> DataFrame:
        schema = f"doc_id bigint, hub bigint, root bigint, {payload.column} {dict(rows.dtypes)[payload.column]}"
        return _apply_per_tile(tiled_docs, payload, similarity, add_roots, schema)

    oversized_blocks = _find_oversized_blocks(blocks, sizes, payload)
    num_tiles = coalesce("first_tiles", lit(1))
    is_hub = col("doc_id") == col("hub")
    tile_ids = when(is_hub, sequence(lit(0), num_tiles - 1)).otherwise(
        array(_assign_chunk(num_tiles))
    )
    assignments = lookup(
        blocks.select("doc_id", "hub"), oversized_blocks, "hub"
    ).select(
        "hub",
        "doc_id",
        col("chunks").isNotNull().alias("crowded"),
        explode(tile_ids).alias("tile"),
    )
    is_oversized = col(payload.column).isNotNull()
    is_unmatched = is_oversized & (col("root") != col("hub"))
    clustered, num_unmatched = staged_and_measured(
        cluster_tiles(rows.join(assignments, "doc_id")), "tiles", count_if(is_unmatched)
    )
    if num_unmatched:
        members = clustered.where(is_oversized).withColumn("loose", is_unmatched)
        clustered = clustered.unionByName(
            cluster_tiles(_split_oversized_blocks(members, oversized_blocks))
        )
    return clustered.where(col("root") != col("doc_id")).selectExpr(
        "hub", "root a", "doc_id b"
    )


def _assign_chunk(num_chunks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_chunks)


def _find_oversized_blocks(
    blocks: DataFrame, sizes: DataFrame, payload: _Payload
) -> DataFrame:
    """Return the blocks larger than one chunk. Members are similar in size, so memory is estimated from the hub."""
    num_members = col("count")
    capacity = col("capacity")
    memory_capacity = (
        ceil(CHUNK_BYTES / (payload.bytes_per_shingle * F.max("n_shingles"))) + 1
    )
    oversized_blocks = (
        blocks.groupBy("hub")
        .count()
        .where(num_members > 2)
        .join(sizes.withColumnRenamed("doc_id", "hub"), "hub")
        .groupBy("hub", num_members)
        .agg(least(lit(CHUNK_DOCUMENTS), memory_capacity).alias("capacity"))
        .where(num_members > capacity)
        .withColumn("chunks", ceil(num_members / capacity))
        .withColumn(
            "first_tiles",
            ceil(num_members / least(capacity, lit(FIRST_TILE_DOCUMENTS))),
        )
    )
    return staged(oversized_blocks.drop("count"), "crowded")


def _split_oversized_blocks(members: DataFrame, crowded: DataFrame) -> DataFrame:
    """Split oversized blocks into chunks and assign them to tiles.

    Members not connected to the hub go into the first chunks, which are paired with every other chunk.
    """
    is_unmatched, num_unmatched_chunks, num_chunks = map(
        col, ("loose", "loose_chunks", "chunks")
    )
    counts = members.where(is_unmatched).groupBy("hub").count().join(crowded, "hub")
    counts = counts.select(
        "hub", num_chunks, ceil(col("count") / col("capacity")).alias("loose_chunks")
    )
    chunk = when(is_unmatched, _assign_chunk(num_unmatched_chunks)).otherwise(
        num_unmatched_chunks + _assign_chunk(num_chunks)
    )
    chunk_limit = when(is_unmatched, num_unmatched_chunks + num_chunks).otherwise(
        num_unmatched_chunks
    )
    return _assign_to_tiles(
        lookup(members, counts, "hub", "inner", rare=True), chunk, chunk_limit
    )


def _assign_to_tiles(
    members: DataFrame, chunk: Column, chunk_limit: Column
) -> DataFrame:
    """Assign each member to the tiles that pair its chunk with every other chunk numbered below ``chunk_limit``."""
    other = col("other")
    tile_id = shiftleft(least(chunk, other), 32) + greatest(chunk, other)
    paired = members.withColumn(
        "other", explode(sequence(lit(0), chunk_limit - 1))
    ).where(chunk != other)
    return paired.withColumns({"tile": tile_id, "crowded": lit(False)})


def _apply_per_tile(
    tiled_docs: DataFrame,
    payload: _Payload,
    similarity: SimilarityConfig,
    tile_func: Callable[[list[dict], Tile], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``tile_func`` to the rows of each tile, hub first. Only rows flagged ``crowded`` retain their payload."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    payload_column = payload.column
    read_members = payload.read

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row, member in zip(
                batch.to_pylist(),
                read_members(batch[payload_column], similarity),
                strict=True,
            ):
                yield row | {
                    "member": member,
                    payload_column: row[payload_column] if row["crowded"] else None,
                }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = (
            list(tile)
            for _, tile in groupby(iter_rows(batches), itemgetter("hub", "tile"))
        )
        results = (
            tile_func(tile, Tile([row["member"] for row in tile], similarity))
            for tile in tiles
        )
        for rows in batched(chain.from_iterable(results), 256):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    partitioned = tiled_docs.select(
        "hub", "tile", "doc_id", "crowded", payload_column
    ).repartition("hub", "tile")
    sorted_docs = partitioned.sortWithinPartitions(
        "hub", "tile", col("doc_id") != col("hub"), "doc_id"
    )
    return map_bounded_batches(
        sorted_docs, process_partition, schema, bulky=payload_column
    )
