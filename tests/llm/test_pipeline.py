import pyarrow as pa
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from musterroll.llm.jobs import PIECE_VOCABULARY, vocabulary_path
from musterroll.scale.staging import staged
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_applies_every_stage_to_edge_case_rows(spark):
    rows = [
        (doc_id, text, "big" if doc_id == 10 else None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    rows += [
        (20, generate_prose(6, 60).replace(" ", "  "), None),
        (21, f"{generate_prose(8, 40)} more", None),
    ]
    rows += [(100 + i, generate_prose(100 + i, 300), "big") for i in range(40)]
    docs = with_conflicting_columns(make_documents_df(spark, rows, source=pa.string()))
    input_columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == input_columns
        texts = collect_sorted_rows(docs, "text")
        docs = staged(stage(spark, docs, "unused"), name)
        ids_by_stage[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(docs, "doc_id")
            if doc_id != 10 and (doc_id or 0) < 100
        ]

    assert ids_by_stage["quality_rules"] == [None, 6, 7, 8, 8, 12, 12, 20, 21]
    assert ids_by_stage["exact_dedup"] == [None, 8, 12, 12, 20, 21]
    assert ids_by_stage["near_dedup"] == [None, 8, 12, 12, 20]
    assert (
        ids_by_stage["source_mixing"]
        == ids_by_stage["sentencepiece"]
        == [doc_id for doc_id in ids_by_stage["near_dedup"] for _ in range(3)]
    )
    processor = SentencePieceProcessor(
        model_file=str(vocabulary_path(PIECE_VOCABULARY))
    )
    assert (
        sorted(
            (processor.decode(ids),)
            for (ids,) in collect_sorted_rows(docs, "token_ids")
        )
        == texts
    )


def test_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, [], source=pa.string()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
    assert result.collect() == []
