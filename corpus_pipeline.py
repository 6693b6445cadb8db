"""Pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the previous stage's output. Results are written to the shared checkpoint directory and read back,
so losing an executor recomputes at most part of one stage. Every stage except the last returns rows from its input
with the schema unchanged. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from musterroll.llm import exact_dedup, jaccard_join, mixing, quality, sentence_pieces
from musterroll.llm.jobs import PIECE_VOCABULARY, vocabulary_path
from musterroll.scale.staging import staged
from musterroll.sources.extract import Extract

SOURCE_WEIGHTS = (1, 2, 3)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible. Null and empty texts count as too short.

    Long texts are not truncated. Duplicate rows are kept or dropped together, and a value equal to a threshold passes.
    """
    return quality.drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by smallest id (nulls last).

    Null, empty and blank texts compare equal. Long texts are not truncated, and identical rows are reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs, exact_dedup.DigestIndex(spark))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Rows with no words or a null id are not clustered.

    Long texts are not truncated, the similarity threshold is inclusive, and identical rows are reduced to one.
    """
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows (up to 3x) to redistribute the total word count across sources by weight.

    Null is treated as a separate source, and rows with no words are dropped. Duplicate rows are counted separately
    and sampled equally often. Long texts are never split or truncated.
    """
    return mixing.plan_mixture(docs, mixing.round_robin_weights(SOURCE_WEIGHTS)).take(
        docs
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids for each row, including duplicates, and whether they decode back to the original text.

    A null text has no tokens. Long texts are not truncated.
    """
    return sentence_pieces.encode_documents(
        docs, sentence_pieces.PieceModel.load(vocabulary_path(PIECE_VOCABULARY))
    )


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = Extract(spark, sf_dir)["documents"]
    for name, stage in PIPELINE_STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
