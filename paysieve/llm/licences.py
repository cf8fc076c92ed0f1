"""Detect licence notices using a positional inverted index of their rare words.

The index stores the positions of each template's highest-IDF words. Every occurrence of an indexed word in a
text votes for a candidate start position of that template. Where two votes agree, the template's key phrases
are verified and the passage is scored. The index is embedded in the query plan as a literal, and texts are
scanned row by row with native Spark expressions, without a shuffle.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.barrier import prevent_pushdown
from paysieve.llm.corpus import lower_ascii, whole_text
from paysieve.llm.expressions import let, find_indices
from paysieve.llm.licence_notices import LICENCE_NAMES, TEMPLATES, LicenceTemplate

# Matches runs of digits, a-z and non-ASCII characters. Expects lowercased text.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# English stop words. For IDF, they are treated as occurring in every licence.
_STOP_WORDS = frozenset(
    "a an and any are as at by for in into is it of or that the this to with you".split()
)
_POSITION_BITS = 32


class LicenceIndex:
    """Inverted index of the templates' rare words, with the metadata needed to verify a match.

    IDF is computed across licence labels. A passage matches if the words found within ``slack`` words of their
    expected positions account for at least ``min_score`` of the template's total IDF. Each template is indexed
    under just enough of its rarest words to guarantee that every match contains two of them.
    """

    def __init__(
        self,
        templates: Sequence[LicenceTemplate] = TEMPLATES,
        min_score: float = 0.7,
        slack: int = 4,
    ) -> None:
        tokenized = [_tokenize(template.text) for template in templates]
        if (
            not tokenized
            or min(map(len, tokenized)) < 2
            or not 0 < min_score <= 1
            or slack < 0
        ):
            raise ValueError(
                "an index needs templates of two or more words, a min_score in (0, 1] and a slack from 0"
            )
        self.min_score, self._slack = min_score, slack
        self._longest = max(map(len, tokenized))
        n_labels = len({template.label for template in templates})
        word_labels = {
            (word, template.label)
            for template, words in zip(templates, tokenized)
            for word in words
        }
        doc_freq = Counter(word for word, _ in word_labels) | Counter(
            dict.fromkeys(_STOP_WORDS, n_labels)
        )

        self._postings: dict[str, list[int]] = defaultdict(list)
        self._entries = []
        for template_id, (template, words) in enumerate(zip(templates, tokenized)):
            weights = [math.log(1 + n_labels / doc_freq[word]) for word in words]
            weights = [weight / sum(weights) for weight in weights]
            for pos in self._rarest_places(weights):
                self._postings[words[pos]].append(
                    (template_id << _POSITION_BITS) + self._longest - pos
                )
            phrases = [
                f" {' '.join(_tokenize(phrase))} " for phrase in template.key_phrases
            ]
            self._entries.append(
                {
                    "label": template.label,
                    "words": words,
                    "weights": weights,
                    "phrases": phrases,
                }
            )

    def _rarest_places(self, weights: list[float]) -> list[int]:
        """Return just enough of the highest-IDF positions that any match must include at least two."""
        positions = sorted(range(len(weights)), key=lambda pos: -weights[pos])
        for n_positions in range(2, len(positions)):
            if (
                sum(weights[pos] for pos in positions[1:n_positions])
                > 1 - self.min_score
            ):
                return positions[:n_positions]
        return positions

    def matches(self, words: Column) -> Column:
        """Return ``label``, ``start`` and ``score`` for each candidate with all key phrases, regardless of score."""
        postings = _nested_literal(self._postings, "map<string, array<bigint>>")
        positions = find_indices(words, lambda word: word.isin(*self._postings))
        # Each vote is packed into one integer: template id in the high bits, candidate start in the low bits.
        votes = F.flatten(
            F.transform(
                positions,
                lambda pos: F.transform(
                    postings[words[pos]], lambda posting: posting + pos
                ),
            )
        )

        def select_candidates(sorted_votes: Column) -> Column:
            def has_nearby_vote(vote: Column, i: Column) -> Column:
                min_distance = F.least(
                    vote - F.get(sorted_votes, i - 1), F.get(sorted_votes, i + 1) - vote
                )
                return min_distance <= 2 * self._slack

            return F.array_distinct(F.filter(sorted_votes, has_nearby_vote))

        verified = F.transform(
            let(F.sort_array(votes), select_candidates),
            lambda vote: self._verify(words, vote),
        )
        return F.filter(verified, lambda match: match.isNotNull())

    def _verify(self, words: Column, vote: Column) -> Column:
        fields = "label string, words array<string>, weights array<double>, phrases array<string>"
        entry = _nested_literal(self._entries, f"array<struct<{fields}>>")[
            F.shiftright(vote, _POSITION_BITS).cast("int")
        ]
        start = (vote.bitwiseAND((1 << _POSITION_BITS) - 1) - self._longest).cast("int")

        def slice_with_slack(offset: Column, length: Column | int) -> Column:
            slice_start = F.greatest(offset - self._slack, F.lit(0))
            return F.slice(
                words,
                slice_start + 1,
                F.greatest(offset + length + self._slack - slice_start, F.lit(0)),
            )

        def match_template(template: Column) -> Column:
            passage = F.concat(
                F.lit(" "),
                F.array_join(slice_with_slack(start, F.size(template["words"])), " "),
                F.lit(" "),
            )
            has_phrases = let(
                passage,
                lambda text: F.forall(
                    template["phrases"], lambda phrase: text.contains(phrase)
                ),
            )
            hits = F.transform(
                template["words"],
                lambda word, pos: F.array_contains(
                    slice_with_slack(start + pos, 1), word
                ),
            )
            penalties = F.zip_with(
                hits,
                template["weights"],
                lambda is_hit, weight: F.when(is_hit, 0.0).otherwise(weight),
            )
            score = F.greatest(
                F.aggregate(penalties, F.lit(1.0), lambda acc, penalty: acc - penalty),
                F.lit(0.0),
            )
            match_start = F.greatest(start, F.lit(0)).cast("long")
            match = F.struct(
                template["label"].alias("label"),
                match_start.alias("start"),
                score.alias("score"),
            )
            return F.when(has_phrases, match)

        return let(entry, match_template)


def scan_licences(
    documents: DataFrame,
    index: LicenceIndex | None = None,
    names: Mapping[str, str] = LICENCE_NAMES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan the full text of each document for licence names and notices.

    Returns one row per input row, with its id and the columns below. Positions are zero-based word offsets.

    - ``n_words``: the word count, splitting on ASCII punctuation and whitespace;
    - ``mentions``: the ``start`` and ``label`` of every occurrence of one of the ``names``;
    - ``notices``: the ``label``, ``start`` and ``score`` of the passages that match a template;
    - ``labels``: the distinct labels of all mentions and notices, sorted;
    - ``score``: the highest score, from 0 to 1, of any candidate that contains its template's key phrases.

    A null or empty text has no words, no labels and a score of 0. Ids may be null or duplicated. Other columns
    are ignored.
    """
    index = index or LicenceIndex()
    tokenized = F.regexp_extract_all(
        lower_ascii(whole_text(text_column)), F.lit(_WORD_PATTERN), 0
    )
    words = F.col("words")
    empty_mentions = F.array().cast("array<struct<start bigint, label string>>")
    mentions = F.concat(
        empty_mentions,
        *(
            _find_mentions(words, _tokenize(name), label)
            for name, label in names.items()
        ),
    )
    detections = F.struct(
        F.sort_array(mentions).alias("mentions"), index.matches(words).alias("matches")
    )
    scanned = documents.select(
        F.col(id_column).alias("id"), prevent_pushdown(tokenized).alias("words")
    ).select(
        "id",
        F.size(words).cast("long").alias("n_words"),
        prevent_pushdown(detections).alias("found"),
    )
    notices = F.filter("found.matches", lambda match: match["score"] >= index.min_score)
    return scanned.select(
        F.col("id").alias(id_column),
        "n_words",
        "found.mentions",
        notices.alias("notices"),
        F.sort_array(F.array_union("found.mentions.label", notices["label"])).alias(
            "labels"
        ),
        F.coalesce(F.array_max("found.matches.score"), F.lit(0.0)).alias("score"),
    )


def _find_mentions(words: Column, phrase: list[str], label: str) -> Column:
    phrase_lit = F.lit(phrase)
    starts = F.when(
        F.array_contains(words, phrase[0]),
        find_indices(words, lambda word: word == phrase[0]),
    )
    starts = F.filter(
        starts.otherwise(F.array()),
        lambda start: F.slice(words, start + 1, len(phrase)) == phrase_lit,
    )
    return F.transform(
        starts,
        lambda start: F.struct(
            start.cast("long").alias("start"), F.lit(label).alias("label")
        ),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal from JSON. The optimizer constant-folds it, so it is parsed only once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
