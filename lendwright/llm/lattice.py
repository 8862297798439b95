"""Build the lattice of all SentencePiece segmentations for a batch of texts.

If no piece contains a pair of adjacent characters, every segmentation has a boundary between them.
Texts are split at these boundaries into short *runs*, about a word each, that are segmented
independently. The lattice is built once per distinct run, and each text is a sequence of runs.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from lendwright.llm.arrays import (
    lengths_to_offsets,
    code_points,
    from_binary,
    from_code_points,
    offsets_to_row_indices,
    to_binary,
)

# Fixed-point unit for surprisals, in nats. Integer sums do not depend on summation order.
NAT_UNIT = 2.0**-32


class Vocabulary:
    """A SentencePiece model's pieces as a trie over *symbols*, the ids of single characters.

    A unigram model's scores are log-probabilities. A BPE model only ranks its pieces, so their
    probabilities are derived from rank using Zipf's law.
    """

    def __init__(self, model_file: bytes) -> None:
        model = self.processor = SentencePieceProcessor(model_proto=model_file)
        self.size = model.vocab_size()
        scores = np.array([model.get_score(piece) for piece in range(self.size)])
        zipf_weights = 1 / np.arange(1, self.size + 1)
        is_ranking = np.array_equal(scores, scores.round())
        self.log_probs = (
            np.log(zipf_weights / zipf_weights.sum()) if is_ranking else scores
        )

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_pieces = [
            piece
            for piece in range(self.size)
            if not any(check(piece) for check in special_checks)
        ]
        piece_codes = {
            piece: code_points(model.id_to_piece(piece)) for piece in normal_pieces
        }
        self._byte_symbols = np.array(
            [model.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
        )
        self._symbol_of = np.full(0x110000, -1, np.int32)
        for piece, codes in piece_codes.items():
            if len(codes) == 1:
                self._symbol_of[codes] = piece
        multi_char_pieces = {
            piece: symbols
            for piece, codes in piece_codes.items()
            if len(symbols := self._symbol_of[codes].tolist()) > 1 and min(symbols) >= 0
        }
        self._build_trie(multi_char_pieces)
        self._index_neighbours(
            {
                pair
                for symbols in multi_char_pieces.values()
                for pair in pairwise(symbols)
            }
        )

    def symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Normalise the texts and return a flat array of symbol ids with per-text offsets.

        Out-of-vocabulary characters use byte fallback if available, otherwise the unknown piece.
        """
        normalised = [self.processor.normalize(text) for text in texts]
        codes = code_points("".join(normalised))
        offsets = lengths_to_offsets(list(map(len, normalised)))
        symbols = self._symbol_of[codes]
        oov_indices = np.flatnonzero(symbols < 0)
        if self._byte_symbols[0] == self.processor.unk_id():
            symbols[oov_indices] = self.processor.unk_id()
            return symbols, offsets
        oov_bytes = np.frombuffer(
            from_code_points(codes[oov_indices]).encode(), np.uint8
        )
        is_lead_byte = oov_bytes & 0xC0 != 0x80
        symbols[oov_indices] = self._byte_symbols[oov_bytes[is_lead_byte]]
        insert_indices = oov_indices[np.cumsum(is_lead_byte)[~is_lead_byte] - 1] + 1
        symbols = np.insert(
            symbols, insert_indices, self._byte_symbols[oov_bytes[~is_lead_byte]]
        )
        return symbols, offsets + np.searchsorted(insert_indices, offsets, side="right")

    def may_join(self, symbols: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent symbols occurs in any piece."""
        indices = self._kind_of[symbols]
        return self._joinable.ravel()[indices[:-1] * len(self._joinable) + indices[1:]]

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next trie states, or -1 for no match. A single symbol's state is its id."""
        indices = self._transitions.get_indexer(states * np.int64(self.size) + symbols)
        return np.where(indices < 0, -1, indices + self.size)

    def _build_trie(self, multi_char_pieces: dict[int, list[int]]) -> None:
        transitions, piece_by_state = {}, {}
        for piece, (state, *suffix) in multi_char_pieces.items():
            for symbol in suffix:
                key = state * self.size + symbol
                state = transitions.setdefault(key, self.size + len(transitions))
            piece_by_state[state] = piece
        self._transitions = pd.Index(list(transitions), dtype=np.int64)
        state_pieces = [piece_by_state.get(state, -1) for state in transitions.values()]
        self.piece_at = np.array([*range(self.size), *state_pieces], np.int32)

    def _index_neighbours(self, pairs: set[tuple[int, int]]) -> None:
        symbols, indices = np.unique(
            np.array([*pairs], np.int64).reshape(-1, 2), return_inverse=True
        )
        self._kind_of = np.zeros(self.size, np.int32)
        self._kind_of[symbols] = np.arange(1, len(symbols) + 1)
        self._joinable = np.zeros((len(symbols) + 1,) * 2, bool)
        self._joinable[indices[:, 0] + 1, indices[:, 1] + 1] = True


@lru_cache(maxsize=1)
def vocabulary_for(model_file: bytes) -> Vocabulary:
    """Load the vocabulary from a serialised model, cached per worker across tasks."""
    return Vocabulary(model_file)


class Lattice:
    """Segmentation lattice with a node per position in each distinct run and an edge per piece.

    A segmentation's probability is proportional to the product of its piece probabilities, raised
    to ``alpha``. A backward pass computes each edge's probability conditional on its source node.
    """

    def __init__(self, vocabulary: Vocabulary, texts: list[str], alpha: float) -> None:
        symbols, self.text_bounds = vocabulary.symbols(texts)
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.may_join(symbols)
        is_boundary[self.text_bounds] = True
        run_offsets = np.flatnonzero(is_boundary)
        runs = to_binary(symbols, run_offsets).dictionary_encode()
        node_symbols, node_offsets = from_binary(runs.dictionary, symbols.dtype)
        self.run_starts = run_offsets[:-1]
        self.run_nodes = node_offsets[runs.indices.to_numpy()]

        remaining = node_offsets[1:][offsets_to_row_indices(node_offsets)] - np.arange(
            len(node_symbols)
        )
        # Order edges by ascending distance from their source node to the end of its run.
        backward_order = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        self._add_edges(vocabulary, node_symbols, remaining, backward_order)
        self._weigh_edges(
            alpha * vocabulary.log_probs[self.piece], remaining, backward_order
        )

    def _add_edges(
        self,
        vocabulary: Vocabulary,
        node_symbols: np.ndarray,
        remaining: np.ndarray,
        backward_order: np.ndarray,
    ) -> None:
        """Traverse the trie from all nodes at once. A node's edges are contiguous, longest first."""
        nodes = np.arange(len(node_symbols))
        states = node_symbols
        matches = []
        self.n_edges = np.zeros(len(node_symbols), np.int64)
        while len(nodes):
            pieces = vocabulary.piece_at[states]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append((nodes[terminal], pieces[terminal]))
            self.n_edges[matches[-1][0]] += 1
            extendable = np.flatnonzero(remaining[nodes] > len(matches))
            states = vocabulary.step(
                states[extendable], node_symbols[nodes[extendable] + len(matches)]
            )
            valid = np.flatnonzero(states >= 0)
            nodes = nodes[extendable[valid]]
            states = states[valid]

        self.source = np.repeat(backward_order, self.n_edges[backward_order])
        self.piece, self.length = np.empty((2, len(self.source)), np.int32)
        self.first_edge = np.empty(len(node_symbols), np.int64)
        self.first_edge[backward_order] = np.cumsum(self.n_edges[backward_order])
        for length, (nodes, pieces) in enumerate(matches, 1):
            edges = self.first_edge[nodes] = self.first_edge[nodes] - 1
            self.piece[edges], self.length[edges] = pieces, length
        # An edge that ends its run has the target -1.
        self.target = np.where(
            self.length < remaining[self.source], self.source + self.length, -1
        )

    def _weigh_edges(
        self, scores: np.ndarray, remaining: np.ndarray, backward_order: np.ndarray
    ) -> None:
        """Compute each edge's ``surprisal`` and its inclusive 64-bit sampling threshold."""
        log_beta = np.zeros(len(remaining) + 1)
        edge_offsets = lengths_to_offsets(self.n_edges[backward_order])
        for start, end in pairwise(
            lengths_to_offsets(np.bincount(remaining)[1:]).tolist()
        ):
            edges = slice(edge_offsets[start], edge_offsets[end])
            scores[edges] += log_beta[self.target[edges]]
            first_edges = edge_offsets[start:end] - edge_offsets[start]
            log_beta[backward_order[start:end]] = np.logaddexp.reduceat(
                scores[edges], first_edges
            )
        scores -= log_beta[self.source]
        self.surprisal = np.rint(scores / -NAT_UNIT).astype(np.int64)

        cdf = np.exp(scores)
        edges = edge_offsets[:-1]
        last_edges = edge_offsets[1:] - 1
        while len(active := np.flatnonzero(edges + 1 < last_edges)):
            edges = edges[active] + 1
            last_edges = last_edges[active]
            cdf[edges] += cdf[edges - 1]
        self.last_draw = (np.minimum(cdf, 1 - 2.0**-53) * 2.0**64).astype(np.uint64)
        self.last_draw[edge_offsets[1:] - 1] = np.iinfo(np.uint64).max
