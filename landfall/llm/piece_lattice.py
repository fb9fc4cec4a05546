"""A SentencePiece vocabulary and the segmentation lattice it defines over a batch of words."""

from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from landfall.llm.text_batches import (
    iter_chunk_bounds,
    concat_ranges,
    run_start_offsets,
)

NO_PIECE = -1
_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ ".encode()
_NORMALIZATION_TEST_TEXT = " A  ﬁ\t①\n"
# This byte never occurs in UTF-8, so no piece can match across it.
_WORD_END = b"\xff"
# Sized so that the edges of one batch fit in the CPU cache.
_NODE_BATCH_SIZE = 1 << 15


class PieceModel:
    """The vocabulary of a lossless model: one with identity normalization and byte fallback.

    A unigram model's scores are log probabilities. A BPE model has only merge ranks, so its
    probabilities are derived from those ranks using Zipf's law.

    Given the longest matching piece at a position, `beginnings` lists every match there: the piece
    itself, the pieces that are its prefixes, and its first byte if its first character is out of
    vocabulary.
    """

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in range(len(model))
            if not any(is_special(piece) for is_special in special_checks)
        }
        normalized = model.normalize(_NORMALIZATION_TEST_TEXT).replace(_SPACE_MARK, " ")
        if (
            normalized != " " + _NORMALIZATION_TEST_TEXT
            or model.unk_id() in self.byte_ids
            or any(b" " in surface.lstrip(b" ") for surface in pieces.values())
        ):
            raise ValueError(
                "the model must keep text unchanged, split at spaces and have bytes"
            )
        surfaces = pieces | {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids)
        }
        surfaces[model.unk_id()] = surfaces[len(model)] = _UNKNOWN_SURFACE
        self._spellings = pa.array(
            [surfaces.get(piece, b"") for piece in range(len(model) + 1)]
        )
        scores = np.array([model.get_score(piece) for piece in pieces])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(pieces) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.log_probabilities = np.full(len(model), scores.min())
        self.log_probabilities[list(pieces)] = scores
        self.lengths = pc.binary_length(self._spellings).to_numpy().astype(np.intp)
        self._build_trie(pieces)
        self._list_beginnings()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of ids to bytes, stripping the leading space added during encoding."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        parts = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        _, part_offsets, data = parts.buffers()
        list_offsets = np.append(
            0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        )
        text_offsets = pa.py_buffer(
            np.frombuffer(part_offsets, np.int32).take(list_offsets)
        )
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, text_offsets, data])
        is_prefixed = pc.if_else(ids.is_valid(), pc.starts_with(texts, " "), None)
        return pc.if_else(is_prefixed, pc.binary_replace_slice(texts, 0, 1, b""), texts)

    def longest_pieces(self, data: np.ndarray) -> np.ndarray:
        """Return the longest piece starting at each byte of `_WORD_END`-terminated words."""
        deepest = self._children[0].take(data)
        positions = np.flatnonzero(deepest != 0)
        state = deepest.take(positions)
        for depth in count(1):
            if not len(positions):
                return self._longest_at.take(deepest)
            state = self._children.take(
                state.astype(np.intp) * 256 + data[depth:].take(positions)
            )
            active = np.flatnonzero(state != 0)
            positions = positions.take(active)
            state = state.take(active)
            deepest[positions] = state

    def all_beginnings(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated prefix lists of `pieces` and the length of each list."""
        counts = self._beginning_counts.take(pieces)
        indices = concat_ranges(self._beginning_starts.take(pieces), counts)
        return self._flat_beginnings.take(indices), counts

    def _build_trie(self, pieces: dict[int, bytes]) -> None:
        ids = {text: piece for piece, text in pieces.items()}
        prefixes = {text[:end] for text in ids for end in range(len(text) + 1)}
        prefixes |= {bytes([byte]) for byte in range(256)} - {_WORD_END}
        states = {prefix: state for state, prefix in enumerate(sorted(prefixes))}
        self._children = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        self._longest_at = np.full(len(states), NO_PIECE)
        self.shorter = np.full(len(self.log_probabilities), NO_PIECE)
        for prefix, state in list(states.items())[1:]:
            parent = states[prefix[:-1]]
            self._children[parent, prefix[-1]] = state
            fallback = self._longest_at[parent] if parent else self.byte_ids[prefix[0]]
            self._longest_at[state] = ids.get(prefix, fallback)
            if prefix in ids and len(prefix.decode()) > 1:
                self.shorter[ids[prefix]] = fallback

    def _list_beginnings(self) -> None:
        def get_prefixes(piece: int) -> tuple[int, ...]:
            return (
                ()
                if piece == NO_PIECE
                else (piece, *get_prefixes(self.shorter.item(piece)))
            )

        # NO_PIECE (-1) indexes the trailing empty entry.
        self.beginnings = [*map(get_prefixes, range(len(self.shorter))), ()]
        self._beginning_counts = np.fromiter(map(len, self.beginnings), np.intp)
        self._beginning_starts = run_start_offsets(self._beginning_counts)
        self._flat_beginnings = np.fromiter(
            chain.from_iterable(self.beginnings), np.intp
        )


class Lattice:
    """A segmentation lattice with a node per byte and word end, and an edge per matching piece.

    A segmentation's weight is the product of its pieces' probabilities raised to `alpha`. Edges are
    implicit: each node stores only its `longest` piece, whose prefixes are its edges, and its
    backward score `onward`, the log total weight of all paths to the end of its word. A word's
    nodes are contiguous from `word_nodes`, so an edge advances by its piece's length in bytes.
    """

    def __init__(self, model: PieceModel, words: pa.Array, alpha: float):
        terminated = pc.binary_join_element_wise(words, _WORD_END, b"")
        sizes = pc.binary_length(terminated).to_numpy()
        data = np.frombuffer(terminated.buffers()[2], np.uint8, sizes.sum())
        self.model = model
        self.weights = alpha * model.log_probabilities
        self.word_nodes = run_start_offsets(sizes)
        self.longest = np.empty(len(data), np.int32)
        self.onward = np.zeros(len(data))
        self._longest_share = np.empty(len(data), np.float32)
        for start, end in (
            iter_chunk_bounds(sizes, _NODE_BATCH_SIZE) if len(sizes) else ()
        ):
            nodes = slice(
                self.word_nodes[start], self.word_nodes[end - 1] + sizes[end - 1]
            )
            self.longest[nodes] = model.longest_pieces(data[nodes])
            self._weigh(nodes, sizes[start:end])

    def edges(self, node: int) -> tuple[int, ...]:
        """Return the pieces that can start at a node, longest first; empty at a word end."""
        return self.model.beginnings[self.longest.item(node)]

    def log_share(self, node: int, piece: int) -> float:
        """Return the log transition probability of taking edge `piece` from `node`."""
        suffix_score = self.onward.item(node + self.model.lengths.item(piece))
        return self.weights.item(piece) + suffix_score - self.onward.item(node)

    def walk(
        self, nodes: np.ndarray, offsets: np.ndarray, uniforms: np.ndarray
    ) -> np.ndarray:
        """Sample a path from each node to the end of its word.

        `offsets` holds each node's byte offset in the text, and `uniforms` a uniform random number
        per byte of the text. Returns the sampled piece that starts at each byte, or NO_PIECE.
        """
        sampled = np.full(len(uniforms), NO_PIECE, np.int32)
        pieces = self.longest.take(nodes)
        while len(nodes):
            self._shorten(
                pieces, nodes, uniforms.take(offsets) - self._longest_share.take(nodes)
            )
            sampled[offsets] = pieces
            lengths = self.model.lengths.take(pieces)
            nodes = nodes + lengths
            offsets = offsets + lengths
            pieces = self.longest.take(nodes)
            active = np.flatnonzero(pieces != NO_PIECE)
            nodes = nodes.take(active)
            offsets = offsets.take(active)
            pieces = pieces.take(active)
        return sampled

    def _shorten(
        self, pieces: np.ndarray, nodes: np.ndarray, residual: np.ndarray
    ) -> None:
        """Step to shorter pieces in place until their cumulative probability exceeds `residual`."""
        model = self.model
        rows = np.flatnonzero(residual >= 0)
        prefix = model.shorter.take(pieces.take(rows))
        residual = residual.take(rows)
        while len(rows):
            pieces[rows], src = prefix, nodes.take(rows)
            beta = self.onward.take(src + model.lengths.take(prefix))
            residual = residual - np.exp(
                self.weights.take(prefix) + beta - self.onward.take(src)
            )
            prefix = model.shorter.take(prefix)
            active = np.flatnonzero((residual >= 0) & (prefix != NO_PIECE))
            rows = rows.take(active)
            prefix = prefix.take(active)
            residual = residual.take(active)

    def _weigh(self, nodes: slice, sizes: np.ndarray) -> None:
        """Run the backward pass on a batch of words, summing path weights in log space."""
        model = self.model
        longest = self.longest[nodes]
        beta = self.onward[nodes]
        distances = np.repeat(np.cumsum(sizes) - 1, sizes) - np.arange(len(longest))
        sort_keys = distances.astype(np.min_scalar_type(sizes.max()))
        order = np.argsort(sort_keys, kind="stable")[len(sizes) :]
        pieces, degrees = model.all_beginnings(longest.take(order))
        targets = order.repeat(degrees) + model.lengths.take(pieces)
        scores = self.weights.take(pieces)
        offsets = np.append(0, np.cumsum(degrees))
        for low, high in pairwise(
            (np.cumsum(np.bincount(distances)) - len(sizes)).tolist()
        ):
            edges = slice(offsets.item(low), offsets.item(high))
            scores[edges] += beta.take(targets[edges])
            starts = offsets[low:high] - edges.start
            beta[order[low:high]] = np.logaddexp.reduceat(scores[edges], starts)
        # A node's only edge has probability exactly 1, so a uniform sample always selects it.
        self._longest_share[nodes][order] = np.exp(
            scores.take(offsets[:-1]) - beta.take(order)
        )
