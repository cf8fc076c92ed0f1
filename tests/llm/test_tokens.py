"""Tests that token counts and IDs match the tokenizers library."""

from __future__ import annotations

import json
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paysieve.llm import jobs
from paysieve.llm.byte_pairs import BytePairEncoder
from paysieve.llm.corpus import resolve_tokenizer_path
from paysieve.llm.tokens import count_tokens
from tests.llm.support import documents, make_edge_case_documents, load_sample_documents
from tests.support import collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "'s",
    "'LL",
    "'",
    " ",
    "  ",
    "\n",
    " ",
    "aaa",
    "Σ",
    "İ",
    "́",
    "7",
]


@cache
def library(name: str = jobs.TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


@cache
def encoder(name: str) -> BytePairEncoder:
    return BytePairEncoder.load(resolve_tokenizer_path(name))


def library_ids(text: str | None, name: str = jobs.TOKENIZER) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_library_for_arbitrary_text(name, texts):
    expected = [library_ids(text, name) for text in texts]
    assert [ids.tolist() for ids in encoder(name).encode(pa.array(texts))] == expected


def test_token_ids_match_library_for_latin_characters():
    texts = [
        f"x{chr(code_point)}y {chr(code_point) * 3} .{chr(code_point)}1"
        for code_point in range(0x380)
    ]
    assert [
        ids.tolist() for ids in encoder(jobs.TOKENIZER).encode(pa.array(texts))
    ] == list(map(library_ids, texts))


def test_counts_bytes_and_tokens_for_each_edge_case_document(spark):
    rows = make_edge_case_documents()
    expected = [
        (
            row["doc_id"],
            len((row["text"] or "").encode()),
            len(library_ids(row["text"])),
        )
        for row in rows
    ]
    assert Counter(
        collect_sorted_tuples(
            count_tokens(documents(spark, rows), resolve_tokenizer_path(jobs.TOKENIZER))
        )
    ) == Counter(expected)


def test_empty_input_produces_no_counts(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(jobs.TOKENIZER)
        ).count()
        == 0
    )


def test_job_counts_tokens_in_sample_corpus(spark, sample_dir):
    counts = {
        row["doc_id"]: len(library_ids(row["text"]))
        for row in load_sample_documents(sample_dir)
    }
    expected = sorted(
        (doc_id, n_tokens, n_tokens > 2048) for doc_id, n_tokens in counts.items()
    )
    assert (
        collect_sorted_tuples(
            jobs.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
        )
        == expected
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    definition = json.loads(
        resolve_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        BytePairEncoder.load(tmp_path / "other.json")
