"""Render conversation turns as ChatML text, token ids and a loss mask."""

import base64
import os
import re
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import NamedTuple

import tiktoken

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used by the byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The tokenizer fails on very long unbroken runs. Split before a space where possible, which leaves tokens unchanged.
TEXT_CHUNK_PATTERN = re.compile(r".{1,20000}(?:\Z|(?<=\S)(?= ))|.{20000}", re.DOTALL)


class RenderedChat(NamedTuple):
    text: str
    ids: list[int]
    mask: list[bool]


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a tiktoken rank file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


class ChatTemplate:
    """ChatML renderer. Turn markers use the two ids after the vocabulary; inside a message they are plain text."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._start = max(ranks.values()) + 1
        self._end = max(ranks.values()) + 2
        markers = {TURN_START: self._start, TURN_END: self._end}
        self.encoding = tiktoken.Encoding(
            "chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=markers
        )
        self._line_break = self._encode("\n")

    def render(self, turns: Iterable[Mapping[str, str]]) -> RenderedChat:
        """Render a conversation. The loss mask is true for assistant content and its end-of-turn token."""
        texts, ids, mask = [], [], []
        for turn in turns:
            role, text = turn["role"], turn["text"]
            header = [self._start, *self._encode(role), *self._line_break]
            body = [*self._encode(text), self._end]
            texts.append(f"{TURN_START}{role}\n{text}{TURN_END}\n")
            ids += header + body + self._line_break
            mask += (
                [False] * len(header)
                + [role == TRAINED_ROLE] * len(body)
                + [False] * len(self._line_break)
            )
        return RenderedChat("".join(texts), ids, mask)

    def _encode(self, text: str) -> list[int]:
        return [
            token
            for chunk in TEXT_CHUNK_PATTERN.findall(text)
            for token in self.encoding.encode_ordinary(chunk)
        ]
