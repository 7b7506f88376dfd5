"""Vectorized word tokenization and hashing for batches of texts."""

import unicodedata
from dataclasses import dataclass

import numpy as np

from daybook.llm.arrays import runs, hash_slices


def _fold_case(character: str) -> int:
    return (
        ord(character.upper()[0].lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else 0
    )


# Maps each Basic Multilingual Plane character to its case-folded form, or to zero if it is a word separator.
CASE_FOLD_TABLE = np.array(
    [_fold_case(chr(code_point)) for code_point in range(0x10000)], np.uint16
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts: maximal runs of letters, marks and digits.

    `points` holds the code points of all texts, with a newline before and after each. Text i begins at
    `text_starts[i]` and contains words `bounds[i]:bounds[i + 1]`. `starts` and `ends` give each word's
    half-open range, and `codes` its case-insensitive 64-bit hash. Characters above U+FFFF separate words.
    """

    points: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray

    def __len__(self) -> int:
        return len(self.codes)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def span(self, text_index: int, first: int, last: int) -> tuple[int, int]:
        """Return the start and end code point offsets of words `first` through `last`, relative to their text."""
        return int(self.starts[first] - self.text_starts[text_index]), int(
            self.ends[last] - self.text_starts[text_index]
        )


def split_words(texts: list[str]) -> Words:
    code_points = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    folded = CASE_FOLD_TABLE.take(code_points, mode="clip")
    starts, ends = runs(folded != 0)
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(starts, text_starts)
    return Words(
        code_points,
        text_starts,
        bounds,
        starts,
        ends,
        hash_slices(folded, starts, ends),
    )
