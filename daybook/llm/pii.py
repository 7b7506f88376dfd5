"""Detect personally identifiable information (PII) in documents.

Regex patterns detect well-formed emails, IP addresses, card numbers and phone numbers (`pii_patterns`).
A skip-chain conditional random field (`skip_chain`) then labels every token, using those matches as features,
and adds what the patterns miss: names, secrets, account numbers and obfuscated contact details.
Its skip edges propagate a label from "Dr. Okafor" to a bare "OKAFOR" many pages away.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substring,
)

from daybook.llm.arrays import hash_combine, mix64, hash_slices
from daybook.llm.frames import bounded_sample, map_text_chunks, sanitise_text
from daybook.llm.pii_examples import generate_synthetic_examples
from daybook.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from daybook.llm.skip_chain import SkipChainCrf, Tokens
from daybook.llm.words import CASE_FOLD_TABLE, Words, split_words
from daybook.operators.workers import make_arrow_udf

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
TRAINING_BATCH_SIZE = 50

LOWER, UPPER, DIGIT = 1, 2, 4
CHAR_CLASSES = (CASE_FOLD_TABLE != 0) * np.array(
    [
        DIGIT if chr(code).isdigit() else UPPER if chr(code).isupper() else LOWER
        for code in range(len(CASE_FOLD_TABLE))
    ],
    np.uint8,
)
# The word lengths at which a new length bin starts.
LENGTH_BIN_EDGES = np.array([2, 3, 4, 5, 8, 10, 13, 15, 18, 20, 21, 30])

# Each feature combines (attribute, token offset) pairs. `case` encodes a token's character classes, `shape`
# adds its length bin, and `form` adds the characters `before` and `after` it.
# `cue` is the token plus the character after it.
FEATURE_TEMPLATES = [
    [("match", 0)],
    [("word", 0)],
    [("shape", 0)],
    [("form", 0)],
    [("case", 0), ("word", -1)],
    [("case", 0), ("cue", -1)],
    [("case", 0), ("word", -1), ("word", -2)],
    [("case", 0), ("case", -1), ("after", -1), ("word", -2)],
    [("case", 0), ("case", -1), ("after", -1), ("word", -2), ("word", -3)],
    [("case", 0), ("case", -1), ("after", -1), ("before", 0)],
    [("case", 0), ("cue", 1)],
    [("case", 0), ("case", 1), ("after", 0)],
    [("shape", 0), ("form", -1), ("shape", -2)],
    [("shape", 0), ("form", 1), ("shape", 2)],
    [("form", 0), ("shape", -1), ("shape", 1)],
]


@dataclass(frozen=True)
class Tagger:
    """A PII tagger backed by a trained CRF, where label i + 1 maps to `kinds[i]`."""

    field: SkipChainCrf
    kinds: tuple[str, ...]

    def spans(self, texts: list[str]) -> list[list[Span]]:
        words = split_words(texts)
        spans_by_text = [find_pattern_spans(text) for text in texts]
        pattern_labels = _spans_to_labels(words, spans_by_text, PATTERN_KINDS)
        tokens = _extract_token_features(words, pattern_labels)
        labels = self.field.beliefs(tokens).argmax(axis=0) * (pattern_labels == 0)
        bounds = np.flatnonzero(
            np.diff(labels, prepend=-1, append=-1)
            | np.diff(tokens.owners, prepend=0, append=0)
        )
        entities = np.flatnonzero(labels[bounds[:-1]])
        for label, start, end in sorted(
            zip(labels[bounds[entities]], bounds[entities], bounds[entities + 1])
        ):
            text_index = tokens.owners[start]
            spans_by_text[text_index].append(
                (self.kinds[label - 1], *words.span(text_index, start, end - 1))
            )
        return spans_by_text


def fit_tagger(
    docs: DataFrame, max_passages: int = 1500, passage_chars: int = 400
) -> Tagger:
    """Train a tagger on synthetic entities injected into up to `max_passages` excerpts of `docs` (doc_id, text).

    No labels are needed. At least as many examples are fully synthetic, so an empty or tiny corpus still works.
    """
    text = sanitise_text(col("text"))
    start = pmod(F.hash("doc_id"), greatest(length(text) - passage_chars, lit(1))) + 1
    excerpts = docs.select(
        "doc_id", substring(text, start, passage_chars).alias("text")
    )
    sample = sorted(
        {
            row.text
            for row in bounded_sample(
                excerpts, "doc_id", docs.count(), max_passages
            ).collect()
        }
    )
    return train(generate_synthetic_examples(sample, 2 * max_passages))


def train(examples: Sequence[tuple[str, Sequence[Span]]]) -> Tagger:
    """Train a tagger on texts with labelled spans of arbitrary kinds."""
    kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
    batches = []
    for start in range(0, len(examples), TRAINING_BATCH_SIZE):
        texts, spans = zip(*examples[start : start + TRAINING_BATCH_SIZE])
        words = split_words(list(texts))
        pattern_labels = _spans_to_labels(
            words, [find_pattern_spans(text) for text in texts], PATTERN_KINDS
        )
        batches.append(
            (
                _extract_token_features(words, pattern_labels),
                _spans_to_labels(words, spans, kinds),
            )
        )
    return Tagger(SkipChainCrf.fit(batches, len(kinds) + 1), kinds)


def detect_pii(
    docs: DataFrame,
    tagger: Tagger,
    text_col: str = "text",
    output_col: str = "personal",
) -> DataFrame:
    """Add a column of PII spans (`SPANS_SCHEMA`) for each full text, without a shuffle.

    Offsets are in code points with exclusive ends. Spans are ordered by kind, `PATTERN_KINDS` first, then by
    start. All pattern matches are kept, and no CRF span overlaps one. A null or empty text has no spans.
    Memory usage scales with the longest text.
    """
    return docs.withColumn(
        output_col, map_text_chunks(tagger.spans, col(text_col), SPANS_SCHEMA)
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a `[KIND]` placeholder. Overlapping spans share one placeholder.

    A null text stays null, and null spans replace nothing.
    """

    def redact_batch(rows: pa.Array) -> pa.Array:
        return pa.array([_redact(**row.as_py()) for row in rows], pa.string())

    return make_arrow_udf(redact_batch, "string")(
        struct(make_valid_utf8(text).alias("text"), spans.alias("spans"))
    )


def _redact(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None or not spans:
        return text
    segments, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            segments += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join([*segments, text[cursor:]])


def _spans_to_labels(
    words: Words, spans_by_text: Sequence[Sequence[Span]], kinds: Sequence[str]
) -> np.ndarray:
    """Label each token with the 1-based index in `kinds` of the span it overlaps, or zero if there is none."""
    labels = np.zeros(len(words), np.int64)
    for offset, spans in zip(words.text_starts, spans_by_text):
        for kind, start, end in spans:
            first_token = np.searchsorted(words.ends, offset + start, side="right")
            labels[first_token : np.searchsorted(words.starts, offset + end)] = (
                kinds.index(kind) + 1
            )
    return labels


def _extract_token_features(words: Words, pattern_labels: np.ndarray) -> Tokens:
    text_ids = words.owners()
    classes = CHAR_CLASSES.take(words.points, mode="clip")
    lengths = words.ends - words.starts
    initial = classes[words.starts]
    rest = np.bitwise_or.reduceat(_mask_positions(classes, words.starts), words.starts)
    case = hash_combine(initial, rest)
    shape = mix64(
        hash_combine(case, np.searchsorted(LENGTH_BIN_EDGES, lengths, side="right"))
    )
    prev_char = words.points[words.starts - 1]
    next_char = words.points[words.ends]
    form = mix64(hash_combine(shape, prev_char, next_char))
    cue = mix64(hash_combine(words.codes, next_char))
    attributes = {
        "match": pattern_labels,
        "word": words.codes,
        "case": case,
        "shape": shape,
        "form": form,
        "cue": cue,
    }
    attributes |= {"before": prev_char, "after": next_char}
    in_same_text = {
        offset: text_ids == _shift(text_ids + 1, offset) - 1 for offset in range(-3, 3)
    }

    def get_attribute(name: str, offset: int) -> np.ndarray:
        return (
            _shift(attributes[name], offset) * in_same_text[offset]
            if offset
            else attributes[name]
        )

    features = np.empty((len(FEATURE_TEMPLATES), len(words)), np.uint64)
    for keys, template, salt in zip(
        features,
        FEATURE_TEMPLATES,
        mix64(np.arange(len(FEATURE_TEMPLATES), dtype=np.uint64) + 1),
    ):
        keys[:] = hash_combine(*(get_attribute(*term) for term in template)) ^ salt

    # Mentions are capitalised or contain a digit. Their keys ignore case and a trailing "s".
    mentions = np.flatnonzero(
        ((initial == UPPER) | ((initial | rest) & DIGIT > 0)) & (lengths > 1)
    )
    casefolded = CASE_FOLD_TABLE.take(words.points, mode="clip")
    ends = words.ends[mentions]
    mention_keys = hash_slices(
        casefolded, words.starts[mentions], ends - (casefolded[ends - 1] == ord("s"))
    )
    return Tokens(features, text_ids, mentions, mention_keys)


def _mask_positions(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    values = values.copy()
    values[indices] = 0
    return values


def _shift(values: np.ndarray, offset: int) -> np.ndarray:
    """Return `values[i + offset]` for each index i, or zero where that is out of bounds."""
    padding = np.zeros(abs(offset), values.dtype)
    return np.concatenate([padding, values, padding])[abs(offset) + offset :][
        : len(values)
    ]
