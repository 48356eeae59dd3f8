"""Word probabilities under a subword unigram model, marginalised over all segmentations."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from feedloom.llm.tokenizers import get_vocabulary_path

PIECE_FILE = "piece_bpe_32k.model"
END_TOKEN_ID = 0

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_ZIPF_OFFSET = 2.7
_WINDOW_BYTES = 2**18


@dataclass(frozen=True)
class SubwordModel:
    """A distribution over subword pieces and the end token. Pieces are byte strings; a space marks a word start.

    Pieces are stored in a trie. ``steps`` holds ``256 * node + byte`` for each transition in ascending order,
    and the transition at index ``i`` leads to node ``i + 1``. ``log_probs`` holds the natural log probability
    of the piece that ends at each node. The root, ``END_TOKEN_ID``, represents the end of a text.
    """

    steps: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> "SubwordModel":
        """Build a model by normalising the pieces' log scores.

        The end token and missing single bytes get the minimum score, so every text has a non-zero probability.
        """
        min_score = min(scores.values())
        all_scores = {
            b"": min_score,
            **{bytes([byte]): min_score for byte in range(256)},
            **scores,
        }
        prefixes = {
            piece[:end] for piece in all_scores for end in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        transitions = np.array(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]
        )
        log_scores = np.array([all_scores.get(prefix, -np.inf) for prefix in nodes])
        return cls(transitions, log_scores - np.logaddexp.reduce(log_scores))

    @classmethod
    def load(cls, path: str | None = None) -> "SubwordModel":
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities and are used directly. BPE scores are integers that only rank
        the pieces, so they are converted to probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(
            model_file=path or get_vocabulary_path(PIECE_FILE)
        )
        special_checks = processor.is_byte, processor.is_control, processor.is_unknown
        regular_ids = [
            i
            for i in range(len(processor))
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = {
            processor.id_to_piece(i)
            .replace(_WORD_START, " ")
            .encode(): processor.get_score(i)
            for i in regular_ids
        }
        scores = {
            piece: score for piece, score in scores.items() if b" " not in piece[1:]
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -np.log(rank + _ZIPF_OFFSET)
                for rank, piece in enumerate(ranked, 1)
            }
        return cls.from_scores(scores)

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all its segmentations."""
        lattice = _Lattice(self, words)
        return lattice.forward()[lattice.finals]

    def expected_uses(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Compute the expected count of each node's piece by forward-backward, weighting words by ``word_counts``."""
        lattice = _Lattice(self, words)
        forward = lattice.forward()
        backward = lattice.backward()
        piece_counts = np.zeros(len(self.log_probs))
        for edges in map(lattice.edges, lattice.windows):
            log_joint = forward[edges.starts] + edges.weights + backward[edges.ends]
            posteriors = np.exp(log_joint - forward[lattice.finals][edges.words])
            piece_counts += np.bincount(
                edges.pieces, posteriors * word_counts[edges.words], len(piece_counts)
            )
        return piece_counts

    def updated(
        self, piece_counts: np.ndarray, prior_strength: float
    ) -> "SubwordModel":
        """Return a copy re-estimated from ``piece_counts``, with this model as a prior of ``prior_strength`` pseudocounts."""
        with np.errstate(divide="ignore"):
            log_counts = np.logaddexp(
                np.log(piece_counts), np.log(prior_strength) + self.log_probs
            )
        return replace(
            self, log_probs=log_counts - np.log(piece_counts.sum() + prior_strength)
        )


class _Edges(NamedTuple):
    """Lattice edges, one per piece occurrence. ``layers`` groups edges by start offset within their words."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    weights: np.ndarray
    layers: list[slice]


class _Lattice:
    """A segmentation lattice for a batch of words, with piece occurrences as edges between byte boundaries.

    Each forward or backward step processes one layer, vectorised across all words. Edges are built one byte
    window at a time, so a word of any length needs little memory beyond that for its boundaries.
    """

    def __init__(self, model: SubwordModel, words: pa.Array):
        prefixed_words = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        lengths = pc.binary_length(prefixed_words).to_numpy().astype(np.int64)
        self._model = model
        self._word_ends = np.cumsum(lengths)
        self._latest = {}
        self._data = np.frombuffer(prefixed_words.buffers()[2], np.uint8, lengths.sum())
        # A word has one more boundary than it has bytes, so shift its offsets by the word index.
        self.finals = self._word_ends + np.arange(len(words))
        self._initials = self.finals - lengths
        self.windows = range(0, len(self._data), _WINDOW_BYTES)

    def forward(self) -> np.ndarray:
        """Return the log of the total probability of all paths from the start of the word to each boundary."""
        log_alpha = self._certain_at(self._initials)
        for edges in map(self.edges, self.windows):
            for layer in edges.layers:
                np.logaddexp.at(
                    log_alpha,
                    edges.ends[layer],
                    log_alpha[edges.starts[layer]] + edges.weights[layer],
                )
        return log_alpha

    def backward(self) -> np.ndarray:
        """Return the log of the total probability of all paths from each boundary to the end of the word."""
        log_beta = self._certain_at(self.finals)
        for edges in map(self.edges, reversed(self.windows)):
            for layer in reversed(edges.layers):
                np.logaddexp.at(
                    log_beta,
                    edges.starts[layer],
                    log_beta[edges.ends[layer]] + edges.weights[layer],
                )
        return log_beta

    def edges(self, window: int) -> _Edges:
        """Return the edges that start in one of the ``windows``, caching the most recent result."""
        if window not in self._latest:
            starts, ends, pieces, word_ids = self._occurrences(window)
            depths = starts + word_ids - self._initials[word_ids]
            order = np.argsort(depths, kind="stable")
            layer_offsets = [
                0,
                *(np.flatnonzero(np.diff(depths[order])) + 1).tolist(),
                len(order),
            ]
            columns = (
                word_ids,
                starts + word_ids,
                ends + word_ids,
                pieces,
                self._model.log_probs[pieces],
            )
            layers = list(starmap(slice, pairwise(layer_offsets)))
            self._latest = {
                window: _Edges(*(column[order] for column in columns), layers)
            }
        return self._latest[window]

    def _certain_at(self, boundaries: np.ndarray) -> np.ndarray:
        log_probs = np.full(len(self._data) + len(self.finals), -np.inf)
        log_probs[boundaries] = 0
        return log_probs

    def _occurrences(self, window: int) -> np.ndarray:
        """Find each piece's start, end, node and word index by traversing the trie from all bytes in a window at once."""
        transitions = self._model.steps
        starts = np.arange(window, min(window + _WINDOW_BYTES, len(self._data)))
        word_ids = np.searchsorted(self._word_ends, starts, side="right")
        states = np.stack(
            [starts, starts, np.full_like(starts, END_TOKEN_ID), word_ids]
        )
        matches = []
        while states.size:
            starts, ends, nodes, word_ids = states
            keys = 256 * nodes + self._data[ends]
            indices = np.minimum(
                np.searchsorted(transitions, keys), len(transitions) - 1
            )
            states = np.stack([starts, ends + 1, indices + 1, word_ids]).compress(
                transitions[indices] == keys, axis=1
            )
            matches.append(
                states.compress(np.isfinite(self._model.log_probs[states[2]]), axis=1)
            )
            states = states.compress(states[1] < self._word_ends[states[3]], axis=1)
        return np.hstack(matches)
