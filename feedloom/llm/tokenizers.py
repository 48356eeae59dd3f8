"""Existing vocabularies, read from their files and sent along with the tasks."""

import base64
import os
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_PAIR_FILE = "byte_bpe_50k.tiktoken"

# How byte-level BPE vocabularies of the GPT-2 kind split a text before merging. The group keeps
# the common cases apart from the look-ahead, so that they are matched without backtracking.
SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

_CHARS_PER_CHUNK = 2**16
_UP_TO_LAST_WORD_END = re.compile(r".*\S(?=[ \n])", re.DOTALL)


def get_vocabulary_path(name: str) -> str:
    """The path of a file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise FileNotFoundError(
            f"pass a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to a folder with {name}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


@dataclass(frozen=True)
class BytePairTokenizer:
    """A byte-level BPE vocabulary. The id after its last one marks the end of a text."""

    ranks: Mapping[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairTokenizer":
        """Read a file with a Base64 token and its rank on each line."""
        lines = (
            Path(path or get_vocabulary_path(BYTE_PAIR_FILE)).read_bytes().splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    @property
    def end_of_text(self) -> int:
        """The id that follows every text."""
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        """How ids are stored: little-endian, in two bytes if they fit and else in four."""
        return np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")

    def encoder(self) -> Callable[[str], np.ndarray]:
        """A function from a whole text to its ids and the end mark. It is costly to build, so keep it for a task."""
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        end = np.array([self.end_of_text], self.dtype)

        def encode(text: str) -> np.ndarray:
            parts = [
                encoding.encode_to_numpy(part, disallowed_special=())
                for part in _parts(text)
            ]
            return np.concatenate([*parts, end], dtype=end.dtype)

        return encode


def _parts(text: str) -> Iterator[str]:
    """A long text in bounded parts. They end where words do, which changes no token, unless a part has no word end."""
    start = 0
    while len(text) - start > _CHARS_PER_CHUNK:
        whole_words = _UP_TO_LAST_WORD_END.match(text, start, start + _CHARS_PER_CHUNK)
        end = whole_words.end() if whole_words else start + _CHARS_PER_CHUNK
        yield text[start:end]
        start = end
    yield text[start:]
