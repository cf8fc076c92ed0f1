"""Keyed, format-preserving pseudonymization of PII and secrets.

A card number maps to another number with a valid checksum, and a date to another date. The mapping is deterministic
across documents, so records stay joinable without a lookup table. Texts are rewritten row by row using native Spark
expressions, without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.expressions import ProjectionChain, let
from paysieve.llm.feistel import permute
from paysieve.llm.private_values import (
    PII_TYPES,
    PII_PREFILTER_PATTERN,
    PiiType,
    replace_matches,
    find_all,
)


def pseudonymize(
    documents: DataFrame,
    key: str,
    pii_types: Sequence[PiiType] = PII_TYPES,
    *,
    text_column: str = "text",
    report_column: str | None = None,
) -> DataFrame:
    """Replace every valid value of ``pii_types`` in the text with a pseudonym, preserving all rows and columns.

    Text length and all other content are unchanged, including numbers that fail validation. Null text stays null.
    ``report_column``, which overwrites any column of that name, lists the ``kind`` and ``pseudonym`` of each value.

    Anyone with ``key`` can :func:`depseudonymize` the values, as can anyone who can read the query plan, which
    contains the key's digest.
    """
    return _transform_documents(
        documents, key, pii_types, text_column, report_column, backwards=False
    )


def depseudonymize(
    documents: DataFrame,
    key: str,
    pii_types: Sequence[PiiType] = PII_TYPES,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Reverse :func:`pseudonymize`, given the same key and PII types."""
    return _transform_documents(
        documents, key, pii_types, text_column, None, backwards=True
    )


def _transform_documents(
    documents: DataFrame,
    key: str,
    pii_types: Sequence[PiiType],
    text_column: str,
    report_column: str | None,
    *,
    backwards: bool,
) -> DataFrame:
    if not key or not pii_types:
        raise ValueError("pseudonyms need a key and at least one kind of value")
    pattern = (
        f"(?<![0-9A-Za-z])(?:{'|'.join(pii_type.pattern for pii_type in pii_types)})"
    )
    text = F.col(text_column).cast("string")
    # A much cheaper prefilter lets most texts skip the full regex.
    may_contain_pii = (
        text.rlike(PII_PREFILTER_PATTERN)
        if set(pii_types) <= set(PII_TYPES)
        else text.isNotNull()
    )
    matches = F.when(may_contain_pii, find_all(text, pattern)).otherwise(F.array())
    projections = ProjectionChain(documents)
    replacements = projections.compute(
        F.transform(
            matches, lambda value: _transform_value(value, key, pii_types, backwards)
        )
    )
    rewritten = F.when(
        F.size(replacements) > 0,
        replace_matches(text, pattern, replacements["pseudonym"]),
    ).otherwise(text)
    report = (
        {report_column: F.filter(replacements, lambda entry: entry["kind"].isNotNull())}
        if report_column
        else {}
    )
    return projections.finish(**report, **{text_column: rewritten})


def _transform_value(
    value: Column, key: str, pii_types: Sequence[PiiType], backwards: bool
) -> Column:
    """Return a struct of the value's ``kind`` and ``pseudonym``. Invalid values pass through with a null ``kind``."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    type_names = F.lit([pii_type.name for pii_type in pii_types])
    type_matches = (
        F.when(
            value.rlike(rf"\A(?:{pii_type.pattern})\z"),
            F.when(pii_type.is_valid(value), i),
        )
        for i, pii_type in enumerate(pii_types)
    )

    def build_replacement(type_index: Column) -> Column:
        def format_value(permuted: Column) -> Column:
            return F.coalesce(
                *(
                    F.when(type_index == i, pii_type.write(value, permuted))
                    for i, pii_type in enumerate(pii_types)
                )
            )

        symbols = F.coalesce(
            *(
                F.when(type_index == i, pii_type.symbols(value))
                for i, pii_type in enumerate(pii_types)
            )
        )
        derived_key = F.concat_ws(":", F.lit(digest), type_names[type_index])
        pseudonym = let(
            let(
                symbols, lambda bound: permute(bound, derived_key, backwards=backwards)
            ),
            format_value,
        )
        is_valid = type_index.isNotNull()
        type_name = F.when(is_valid, type_names[type_index]).alias("kind")
        return F.struct(
            type_name, F.when(is_valid, pseudonym).otherwise(value).alias("pseudonym")
        )

    return let(F.coalesce(*type_matches), build_replacement)
