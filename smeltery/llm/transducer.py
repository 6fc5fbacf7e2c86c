"""A SentencePiece model implemented as a cascade of weighted finite-state transducers.

    input  o  character map  o  normaliser  o  (pieces | byte fallback)*  o  merge order

Weights are in the tropical semiring: they are summed along a path and minimised across paths. A
unigram model weights each piece by its negated score. BPE scores are merge ranks, not costs, so
every BPE piece has weight 1, and the last transducer assigns infinite weight to adjacent pieces
that violate the merge order. The only finite path is then the BPE segmentation (Berglund and van
der Merwe, "Formalizing BPE Tokenization", 2023).

The transducers are stored as arc tables and composed lazily with a batch of inputs at a time. The
optional character map is implemented in :mod:`smeltery.llm.character_map`.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from smeltery.llm.arrays import changes, mix64, lengths_to_offsets, expand_segments
from smeltery.llm.piece_model import SPACE_MARK, PieceType, PieceModel

_FALLBACK = -1
_FALLBACK_PENALTY = 10.0


class Normaliser:
    """Replaces spaces with markers, optionally adding a prefix marker and removing extra spaces."""

    _START, _TEXT, _GAP = range(3)

    def __init__(self, model: PieceModel):
        start = self._START
        text = self._TEXT
        gap = self._GAP
        prefix = int(model.adds_prefix)
        # Each state has two (next state, markers emitted) arcs: for a non-space, then for a space.
        # A non-space character is copied to the output after the markers.
        if model.squeezes_spaces:
            arcs = [
                [(text, prefix), (start, 0)],
                [(text, 0), (gap, 0)],
                [(text, 1), (gap, 0)],
            ]
        else:
            arcs = [[(text, prefix), (text, prefix + 1)], [(text, 0), (text, 1)]]
        self._next, self._marks = np.moveaxis(arcs, 2, 0)

    def apply(
        self, characters: np.ndarray, offsets: np.ndarray, is_text_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Normalise a batch of inputs. Each must start a text or follow a non-space character."""
        input_idx, position = expand_segments(np.diff(offsets))
        is_space = characters == ord(" ")
        non_space_counts = lengths_to_offsets(~is_space)
        at_start = is_text_start[input_idx] & (
            non_space_counts[:-1] == non_space_counts[offsets[input_idx]]
        )
        state = np.where(at_start, self._START, self._TEXT)
        # A run of spaces reaches the same state as a single space.
        state = np.where(
            np.roll(is_space, 1) & (position > 0), self._next[state, 1], state
        )
        output_offsets = lengths_to_offsets(
            self._marks[state, is_space.astype(int)] + ~is_space
        )
        output = np.full(output_offsets[-1], ord(SPACE_MARK), np.int64)
        output[output_offsets[1:][~is_space] - 1] = characters[~is_space]
        return output, output_offsets[offsets]


@dataclass(frozen=True)
class Lattice:
    """Arcs between input positions, each emitting a piece or falling back to bytes."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


class PieceTrie:
    """A trie that maps pieces to their ids, with a fallback arc for unknown characters."""

    def __init__(self, model: PieceModel):
        arcs, final_states = {}, {}
        for text, piece in model.ids_of(PieceType.NORMAL).items():
            state = 0
            for character in text:
                state = arcs.setdefault((state, ord(character)), len(arcs) + 1)
            final_states[state] = piece
        self._arcs = _PairTable(arcs, missing=0)
        self._piece_of_state = np.full(len(arcs) + 1, _FALLBACK)
        self._piece_of_state[list(final_states)] = list(final_states.values())
        costs = [1.0 if model.is_bpe else -piece.score for piece in model.pieces]
        self.weights = np.array([*costs, max(costs) + _FALLBACK_PENALTY])

    def compose(self, characters: np.ndarray, offsets: np.ndarray) -> Lattice:
        """Build the lattice by traversing the trie from every position of every input."""
        limit = np.repeat(offsets[1:], np.diff(offsets))
        start = np.arange(len(characters))
        end = start + 1
        state = self._arcs.get(np.zeros_like(start), characters)
        matches = [(start, end, self._piece_of_state[state])]
        while (active := np.flatnonzero((state > 0) & (end < limit[start]))).size:
            state = self._arcs.get(state[active], characters[end[active]])
            start, end = start[active], end[active] + 1
            final = np.flatnonzero(self._piece_of_state[state] != _FALLBACK)
            matches.append(
                (start[final], end[final], self._piece_of_state[state[final]])
            )
        return Lattice(*map(np.concatenate, zip(*matches)))


class MergeOrderAcceptor:
    """An acceptor of piece sequences whose state is the last piece. Arcs are computed lazily.

    Two pieces may be adjacent if no merge across their boundary takes priority while each piece
    is being merged from its own characters.
    """

    _REMEMBERED_ARCS = 2**20

    def __init__(self, model: PieceModel):
        ids = model.ids_of(PieceType.NORMAL)
        scores = {text: model.pieces[piece].score for text, piece in ids.items()}
        merges = {
            (ids[text[:split]], ids[text[split:]]): score
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._merges = _PairTable(merges, missing=-np.inf)
        # For each piece and merge step: the first and last symbols, and the next merge's score.
        shape = len(model.pieces), max(map(len, ids))
        self._first, self._last = np.zeros((2, *shape), np.int32)
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._can_form = np.ones(len(model.pieces) + 1, bool)
        for text, piece in ids.items():
            symbols = list(text)
            for step in range(len(text)):
                self._first[piece, step] = ids[symbols[0]]
                self._last[piece, step] = ids[symbols[-1]]
                pair_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                    break
                idx = pair_scores.index(best_score)
                symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
                self._next_score[piece, step] = best_score
            self._can_form[piece] = len(symbols) == 1
        self._remembered = None

    def weights(self, previous: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Return 0 for allowed transitions and infinity otherwise. Fallback resets the state."""
        if self._remembered is None:
            self._remembered = np.full(self._REMEMBERED_ARCS, -1)
        allowed = self._can_form[piece]
        pair_idx = np.flatnonzero(
            (previous != _FALLBACK) & (piece != _FALLBACK) & allowed
        )
        arc_key = previous[pair_idx] << 31 | piece[pair_idx]
        slot = mix64(arc_key.view(np.uint64)).view(np.int64) & self._REMEMBERED_ARCS - 1
        entry = self._remembered[slot]
        if (misses := np.flatnonzero(entry >> 1 != arc_key)).size:
            is_compatible = self._stay_apart(
                previous[pair_idx[misses]], piece[pair_idx[misses]]
            )
            self._remembered[slot[misses]] = entry[misses] = (
                arc_key[misses] << 1 | is_compatible
            )
        allowed[pair_idx] = entry & 1
        return np.where(allowed, 0.0, np.inf)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces forms without a merge across its boundary.

        The merges of both pieces are replayed highest score first, with ties broken leftmost first.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(active):
            left_idx = (left[active], left_step[active])
            right_idx = (right[active], right_step[active])
            left_score = self._next_score[left_idx]
            right_score = self._next_score[right_idx]
            boundary_score = self._merges.get(
                self._last[left_idx], self._first[right_idx]
            )
            is_compatible[active] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            left_step[active] += left_score >= right_score
            right_step[active] += left_score < right_score
            active = active[
                is_compatible[active] & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_compatible


class Transducer:
    """The full transducer cascade, from characters to piece ids."""

    def __init__(self, model: PieceModel):
        self._normaliser = Normaliser(model)
        self._pieces = PieceTrie(model)
        self._merge_order = MergeOrderAcceptor(model) if model.is_bpe else None
        byte_ids = model.ids_of(PieceType.BYTE)
        self._byte_ids = np.array([byte_ids[f"<0x{byte:02X}>"] for byte in range(256)])

    def encode(
        self, inputs: list[str], is_text_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the ids on each input's shortest path, and per-input offsets."""
        characters = np.frombuffer("".join(inputs).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(np.fromiter(map(len, inputs), np.int64))
        characters, offsets = self._normaliser.apply(characters, offsets, is_text_start)
        starts, pieces = self._shortest_path(
            self._pieces.compose(characters, offsets), offsets[-1]
        )

        is_fallback = pieces == _FALLBACK
        unknown_chars = characters[starts[is_fallback]]
        token_counts = np.ones(len(pieces), np.int64)
        token_counts[is_fallback] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        fallback_bytes = (
            unknown_chars.astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids = np.repeat(pieces, token_counts)
        ids[ids == _FALLBACK] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return ids, lengths_to_offsets(token_counts)[np.searchsorted(starts, offsets)]

    def _shortest_path(
        self, lattice: Lattice, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of each arc on the shortest path.

        Every path passes through the cut points (positions that no arc spans), so the segments
        between them are relaxed in parallel, in topological order. One backpointer per position
        is enough: without merge order, weights do not depend on earlier pieces, and with it only
        one path to a position is finite.
        """
        opened_arcs = np.bincount(lattice.start + 1, minlength=size + 1)
        is_cut_point = (
            np.cumsum(opened_arcs - np.bincount(lattice.end, minlength=size + 1)) == 0
        )
        cut_points = np.flatnonzero(is_cut_point)
        depth = expand_segments(np.diff(cut_points))[1][lattice.start]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )

        distance = np.full(size + 1, np.inf)
        backpointers, last_piece = np.full((2, size + 1), _FALLBACK)
        for first, last in pairwise(
            [*np.flatnonzero(changes(depth[order])), len(order)]
        ):
            arcs = order[first:last]
            start = lattice.start[arcs]
            end = lattice.end[arcs]
            piece = lattice.piece[arcs]
            cost = (
                np.where(is_cut_point[start], 0.0, distance[start])
                + self._pieces.weights[piece]
            )
            if self._merge_order:
                cost += self._merge_order.weights(last_piece[start], piece)
            improved = np.flatnonzero(cost < distance[end])
            end = end[improved]
            distance[end], backpointers[end] = cost[improved], start[improved]
            last_piece[end] = piece[improved]

        on_path = np.zeros(size + 1, bool)
        ends = cut_points[1:]
        while len(ends):
            on_path[ends] = True
            ends = backpointers[ends][~is_cut_point[backpointers[ends]]]
        return backpointers[on_path], last_piece[on_path]


class _PairTable:
    """A lookup table keyed by pairs of small non-negative integers, backed by sorted arrays."""

    def __init__(self, entries: dict[tuple[int, int], float], missing: float):
        pairs = sorted(entries)
        self._keys = np.array(
            [*(left << 32 | right for left, right in pairs), 2**63 - 1]
        )
        self._values = np.array([*map(entries.get, pairs), missing])

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        idx = np.searchsorted(self._keys, keys)
        return self._values[np.where(self._keys[idx] == keys, idx, -1)]
