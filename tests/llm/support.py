"""Small test corpora and reference implementations. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import Values, create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "key",
        "row",
        "size",
        "score",
        "words",
        "node",
        "count",
        "length",
        "offset",
        "mass",
        "target",
        "copies",
    ),
    *(
        "found",
        "identity",
        "digest",
        "component_id",
        "n_tokens",
        "lang_pred",
        "fingerprint",
        "_step_0",
        "dotted.name",
    ),
)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> Values:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text or "") or None,
    }


def make_documents(texts: Iterable[str | None]) -> list[Values]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def documents(spark: SparkSession, rows: Iterable[Values]) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("crawl"), F.lit(7)).alias("metadata")
    )


def load_sample_documents(data_dir: str) -> list[Values]:
    return pq.read_table(Path(data_dir, "documents.parquet")).to_pylist()


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 7)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def make_edge_case_documents() -> list[Values]:
    """Return rows covering nulls in every column, empty and very long texts, ties, and duplicate rows and IDs."""
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\r\n\x0b\x0c "),
        make_document(4, "Word"),
        make_document(5, "word", lang=None),
        make_document(6, generate_text(1, 60_000), source=None),
        make_document(7, "ab" * 5_000),
        make_document(
            8, "ÉCOLE İstanbul ΟΔΟΣ 東京 🙂 é\x00\x1c\x85 K", lang="fr", source="books"
        ),
        make_document(9, "123 !!! 4.5"),
        make_document(10, generate_text(2, 40)),
        make_document(10, generate_text(2, 40)),
        make_document(11, generate_text(3, 40)),
        make_document(11, generate_text(4, 50)),
        make_document(-12, generate_text(2, 40)),
        make_document(None, generate_text(5, 30)),
        make_document(None, generate_text(6, 30)),
        make_document(None, None, None, None),
    ]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def compute_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
