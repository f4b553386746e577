"""Subword segmentation lattices and the forward-backward algorithm in log space."""

import json
from collections.abc import Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece

from floodsift.llm.arrays import (
    lengths_to_bounds,
    coverage_mask,
    find_list_indices,
    run_bounds,
)
from floodsift.llm.documents import require
from floodsift.llm.tokenizer import WORD_MARK, read_tokenizer_file

# The end-of-text piece is the empty byte string, so it sorts first.
END_PIECE = 0

_WORD_END = 0xFF
_ZIPF_OFFSET = 10


class Vocabulary:
    """Subword pieces and their ``scores``, natural-log probabilities normalized so the probabilities sum to 1.

    ``WORD_MARK`` (U+2581) starts a word and ``</s>`` ends a text. If missing, ``</s>`` and the single-byte pieces
    are added with the lowest score, so any text can be segmented.
    """

    def __init__(self, piece_scores: Mapping[str, float]):
        scores = dict.fromkeys(
            [b"", *(bytes([byte]) for byte in range(_WORD_END))],
            min(piece_scores.values()),
        )
        for piece, score in piece_scores.items():
            scores[
                b"" if piece == "</s>" else piece.replace(WORD_MARK, " ").encode()
            ] = score
        self.pieces = sorted(scores)
        self.scores = np.array([scores[piece] for piece in self.pieces], float)
        self.scores -= np.logaddexp.reduce(self.scores)

        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        trie_edges = sorted(
            (nodes[prefix[:-1]] << 8 | prefix[-1], nodes[prefix])
            for prefix in prefixes[1:]
        )
        self._branches, self._children = np.array(trie_edges).T.copy()
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a unigram ``.json`` file or a SentencePiece ``.model`` file.

        A BPE model's scores are merge ranks, not log probabilities, and are converted using Zipf's law.
        """
        content = read_tokenizer_file(path)
        if path.endswith(".json"):
            model = json.loads(content)["model"]
            require(
                model["type"] == "Unigram",
                f"{path} has no scores; use a unigram model or a .model file.",
            )
            return cls({piece: score for piece, score in model["vocab"] if score < 0})
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        special_checks = model.is_control, model.is_unknown, model.is_byte
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log(
                np.argsort(np.argsort(-scores, kind="stable")) + _ZIPF_OFFSET
            )
        return cls(dict(zip(model.id_to_piece(ids), scores.tolist())))

    def occurrences(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece in ``data``, which must end with a non-UTF-8 sentinel byte."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        for length in count(1):
            edge_keys = nodes << 8 | data[starts + length - 1]
            edge_ids = np.minimum(
                np.searchsorted(self._branches, edge_keys), len(self._branches) - 1
            )
            has_edge = self._branches[edge_ids] == edge_keys
            starts = starts[has_edge]
            nodes = self._children[edge_ids[has_edge]]
            is_piece = self._piece_at[nodes] >= 0
            matches.append(
                (
                    starts[is_piece],
                    starts[is_piece] + length,
                    self._piece_at[nodes[is_piece]],
                )
            )
            if not len(starts):
                return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """Lattices for a batch of words, split into segments at every byte boundary that no piece spans.

    Every segmentation passes through these boundaries, so a word's probability is the product of its segment
    probabilities. Each step of the forward and backward passes advances all segments by one byte, so few
    steps are needed even for text without spaces.
    """

    def __init__(self, words: pa.StringArray, vocabulary: Vocabulary):
        encoded_words = [
            b" %b%c" % (word, _WORD_END) for word in words.cast(pa.binary()).to_pylist()
        ]
        data = np.frombuffer(b"".join(encoded_words), np.uint8)
        starts, ends, pieces = vocabulary.occurrences(data)
        is_boundary = ~coverage_mask(len(data), starts + 1, ends)
        boundaries = np.flatnonzero(is_boundary)
        is_in_word = data[boundaries[:-1]] != _WORD_END
        segment_starts = boundaries[:-1][is_in_word]
        segment_ends = boundaries[1:][is_in_word]
        self._words = find_list_indices(
            lengths_to_bounds([len(word) for word in encoded_words]), segment_starts
        )

        segment_ids = np.cumsum(is_boundary & (data != _WORD_END))[starts] - 1
        depths = (starts - segment_starts[segment_ids]).astype(
            np.min_scalar_type((segment_ends - segment_starts).max())
        )
        order = np.argsort(depths, kind="stable")
        self._steps = run_bounds(depths[order])
        self._stretches = segment_ids[order]
        self._pieces = pieces[order]
        # Offset node ids by the segment index so that adjacent segments do not share a node.
        self._starts, self._ends = (
            starts[order] + self._stretches,
            ends[order] + self._stretches,
        )
        self._firsts = segment_starts + np.arange(len(segment_starts))
        self._lasts = segment_ends + np.arange(len(segment_ends))

    def _sums(self, weights: np.ndarray, forward: bool) -> np.ndarray:
        """Return the log probability of all paths between each node and its segment's start (forward) or end."""
        initial_nodes, sources, targets = (
            (self._firsts, self._starts, self._ends)
            if forward
            else (self._lasts, self._ends, self._starts)
        )
        log_probs = np.full(self._lasts[-1] + 1, -np.inf)
        log_probs[initial_nodes] = 0
        for step in range(len(self._steps) - 1)[:: 1 if forward else -1]:
            edges = slice(self._steps[step], self._steps[step + 1])
            np.logaddexp.at(
                log_probs, targets[edges], log_probs[sources[edges]] + weights[edges]
            )
        return log_probs

    def log_likelihoods(self, scores: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over all of its segmentations."""
        return np.bincount(
            self._words, self._sums(scores[self._pieces], forward=True)[self._lasts]
        )

    def expected_counts(
        self, scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighted by ``word_counts``."""
        weights = scores[self._pieces]
        log_alpha = self._sums(weights, forward=True)
        log_beta = self._sums(weights, forward=False)
        log_scales = np.log(word_counts)[self._words] - log_alpha[self._lasts]
        edge_counts = np.exp(
            log_scales[self._stretches]
            + log_alpha[self._starts]
            + weights
            + log_beta[self._ends]
        )
        return np.bincount(self._pieces, edge_counts, len(scores))
