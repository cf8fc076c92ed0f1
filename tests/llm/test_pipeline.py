"""End-to-end pipeline tests that check each stage's output against its input. All personal data is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from paysieve.llm.stages import run_stages
from tests.llm.support import (
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.llm.test_mixing import reference_targets
from tests.llm.test_packing import count_gapless_sequences, expected_pieces
from tests.support import records

CARD_NUMBER = "4111111111111111"


def count_id_text_pairs(rows) -> Counter:
    return Counter((row["doc_id"], row["text"]) for row in rows)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, output):
    clean_docs = [
        make_document(100 + i, generate_text(100 + i, 200), source=f"source {i % 4}")
        for i in range(60)
    ]
    near_duplicate = make_document(200, generate_text(100, 200) + " the end")
    pii_doc = make_document(201, f"{generate_text(7, 90)} {CARD_NUMBER}")
    input_df = documents(
        spark, [*make_edge_case_documents(), *clean_docs, near_duplicate, pii_doc]
    )
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = records(corpus_pipeline.run(spark, str(tmp_path), output.path))

    stage_dfs = [
        spark.read.parquet((output / name).path) for name in output.names()[:-1]
    ]
    assert all(stage_df.dtypes == input_df.dtypes for stage_df in stage_dfs)
    language_filtered, deduplicated, pseudonymized, mixed = map(records, stage_dfs)
    assert {
        text
        for _, text in count_id_text_pairs(records(input_df))
        - count_id_text_pairs(language_filtered)
    } == {
        *(None, "", " \t\r\n\x0b\x0c ", "123 !!! 4.5"),
        *("ab" * 5_000, "Word", "word"),
    }
    assert sorted(
        doc_id
        for doc_id, _ in (
            count_id_text_pairs(language_filtered) - count_id_text_pairs(deduplicated)
        ).elements()
    ) == [10, 10, 200]
    assert list(
        count_id_text_pairs(deduplicated) - count_id_text_pairs(pseudonymized)
    ) == [(201, pii_doc["text"])]
    assert len(pseudonymized) == len(deduplicated) and not any(
        CARD_NUMBER in row["text"] for row in pseudonymized
    )

    assert (
        count_id_text_pairs(mixed).keys() <= count_id_text_pairs(pseudonymized).keys()
        and max(count_id_text_pairs(mixed).values()) == 3
    )
    for source, target in reference_targets(pseudonymized).items():
        max_doc_words = max(
            len(split_words(row["text"]))
            for row in pseudonymized
            if row["source"] == source
        )
        n_sampled_words = sum(
            len(split_words(row["text"])) for row in mixed if row["source"] == source
        )
        assert n_sampled_words == pytest.approx(target, abs=max_doc_words / 2)
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == Counter(
        expected_pieces(mixed, 2048)
    )
    assert (
        count_gapless_sequences(pieces, 2048)
        < 1.1 * sum(piece["length"] for piece in pieces) / 2048
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, output):
    documents(spark, [make_document(1, "text")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def duplicate_rows(session, docs, data_dir):
        return docs.union(docs)

    def fail_stage(session, docs, data_dir):
        raise ConnectionError("the cluster is gone")

    with pytest.raises(ConnectionError):
        run_stages(
            spark,
            str(tmp_path),
            [("first", duplicate_rows), ("second", fail_stage)],
            output.path,
        )
    assert (
        run_stages(
            spark,
            str(tmp_path),
            [("first", fail_stage), ("second", duplicate_rows)],
            output.path,
        ).count()
        == 4
    )
