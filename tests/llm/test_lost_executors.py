"""Verify that multi-stage operators return correct results when completed stages have to be recomputed."""

import pytest

from musterroll.llm.exact_dedup import DigestIndex, find_exact_duplicates
from musterroll.llm.jaccard_join import find_near_duplicates
from musterroll.llm.minhash_dedup import find_duplicates
from tests.llm.corpus import make_documents_df
from tests.llm.test_exact_dedup import reference_exact_dedup
from tests.llm.test_jaccard_join import (
    generate_near_duplicates,
    brute_force_jaccard_components,
)
from tests.llm.test_minhash_dedup import brute_force_dedup
from tests.support import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("losing_shuffle_output")

ROWS = generate_near_duplicates(150, seed=2)


def test_exact_dedup_tolerates_executor_loss_and_indexes_each_digest_once(spark):
    index = DigestIndex(spark)
    expected = sort_rows(reference_exact_dedup(ROWS))
    assert (
        collect_sorted_rows(
            find_exact_duplicates(make_documents_df(spark, ROWS), index)
        )
        == expected
    )
    assert spark.read.parquet(index.location).count() == len(
        {row[-1] for row in expected}
    )


def test_jaccard_dedup_tolerates_executor_loss(spark):
    assert collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, ROWS))
    ) == brute_force_jaccard_components(ROWS)


def test_minhash_dedup_tolerates_executor_loss(spark):
    assert collect_sorted_rows(
        find_duplicates(make_documents_df(spark, ROWS))
    ) == brute_force_dedup(ROWS)
