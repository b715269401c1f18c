"""A unigram model over an existing subword vocabulary, marginalized over all segmentations.

A text is modeled as its words, each prefixed with one space, followed by an end token. No piece
crosses a word boundary, so a text's lattice is the concatenation of its word lattices, and each
distinct word needs only one pass. The model is byte-level and every byte is a piece, so no text
has zero probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import ahocorasick
import numpy as np
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.words import lengths_to_offsets, run_starts

# The end token's prior probability, and the rank offset that flattens the head of the Zipf curve.
_END_SHARE, _RANK_OFFSET = 1e-3, 10


@dataclass(frozen=True)
class PieceModel:
    """Subword pieces and their natural log probabilities. The last score is for the end token."""

    pieces: tuple[bytes, ...]
    scores: np.ndarray

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceModel":
        """Load pieces and scores from a SentencePiece model.

        A unigram model's scores are log probabilities. A BPE model's scores are integers that
        only rank the pieces, so they are converted to probabilities using Zipf's law.
        """
        sp = SentencePieceProcessor(model_file=path)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        ids = [
            i for i in range(len(sp)) if not any(check(i) for check in special_checks)
        ]
        scores = np.array([sp.get_score(i) for i in ids])
        if np.array_equal(scores, np.round(scores)):
            ranks = np.argsort(np.argsort(-scores, kind="stable"))
            scores = -np.log(ranks + _RANK_OFFSET)
        pieces = [sp.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        return cls.from_scores(dict(zip(pieces, scores)))

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> "PieceModel":
        """Add any missing single-byte pieces at the minimum log weight, then normalize."""
        min_score = min(scores.values())
        scores = {bytes([value]): min_score for value in range(256)} | scores
        weights = np.array(list(scores.values()), np.float64)
        weights += np.log1p(-_END_SHARE) - np.logaddexp.reduce(weights)
        return cls(tuple(scores), np.append(weights, np.log(_END_SHARE)))

    def updated(self, counts: np.ndarray, prior_count: float) -> "PieceModel":
        """Return a copy rescored from counts plus ``prior_count`` pseudocounts from this model."""
        smoothed = counts + prior_count * np.exp(self.scores)
        return PieceModel(self.pieces, np.log(smoothed / smoothed.sum()))

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        """An Aho-Corasick automaton that finds all piece matches in bytes decoded as Latin-1."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(self.pieces):
            if b" " not in piece[1:]:
                automaton.add_word(piece.decode("latin-1"), piece_id)
        automaton.make_automaton()
        return automaton


class Lattice:
    """A batch of word lattices, with a node per byte boundary and an arc per matched piece."""

    def __init__(self, words: Sequence[bytes], model: PieceModel):
        text = b" " + b" ".join(words)
        matches = np.fromiter(
            chain.from_iterable(model.matcher.iter(text.decode("latin-1"))), int
        )
        last_byte = matches[0::2]
        self._pieces = matches[1::2]
        sizes = np.array([len(word) + 1 for word in words])
        word_indices = np.repeat(np.arange(len(words)), sizes)[last_byte]
        node_offsets = lengths_to_offsets(sizes + 1)
        self._model, self._word = model, word_indices
        self._first = node_offsets[:-1]
        self._last = node_offsets[1:] - 1
        self._heads = last_byte + word_indices + 1
        self._tails = (
            self._heads - np.fromiter(map(len, model.pieces), int)[self._pieces]
        )
        self._weights = model.scores[self._pieces]
        self._forward = self._sweep(self._first, self._tails, self._heads)

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's natural log probability, marginalized over its segmentations."""
        return self._forward[self._last]

    def expected_counts(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies."""
        backward = self._sweep(self._last, self._heads, self._tails)
        arc_scores = self._forward[self._tails] + self._weights + backward[self._heads]
        counts = (
            np.exp(arc_scores - self.log_likelihoods()[self._word])
            * frequencies[self._word]
        )
        return np.bincount(self._pieces, counts, len(self._model.scores))

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the log of the total weight of all paths to each node from its word's origin."""
        totals = np.full(self._last[-1] + 1, -np.inf)
        totals[origins] = 0
        distances = np.abs(targets - origins[self._word])
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        weights = self._weights[order]
        for bounds in pairwise([*run_starts(distances[order]), len(order)]):
            arcs = slice(*bounds)
            np.logaddexp.at(
                totals, targets[arcs], totals[sources[arcs]] + weights[arcs]
            )
        return totals
