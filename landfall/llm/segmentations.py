"""Sample distinct SentencePiece encodings of full texts, and decode token ids back to text.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples them
without replacement. An A* search finds the top k without enumerating the rest: each entry in its
priority queue is a set of lattice paths, prioritized by the maximum perturbed score in the set,
which can be sampled from the set's total probability alone (Maddison, Tarlow and Minka, "A*
sampling", 2014; Kool, van Hoof and Welling, "Stochastic beams and where to find them", 2019).

Pieces never cross word boundaries, so the lattice is built only for a batch's distinct words.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from landfall.llm.corpus import qualified_column
from landfall.llm.piece_lattice import NO_PIECE, Lattice, PieceModel
from landfall.llm.text_batches import iter_chunk_bounds, text_or_empty, iter_text_slices
from landfall.llm.tokenizer_files import broadcast_tokenizer
from landfall.operators.batches import map_batches

# Larger slices deduplicate more words. A lattice uses 16 bytes of memory per byte of its words.
_BYTES_PER_LATTICE = 8 << 20
_BYTES_PER_WALK = 1 << 18
_SAMPLE_SCHEMA = "sample int, ids array<int>, log_probability double, log_inclusion double, round_trip boolean"


def sample_encodings(
    docs: DataFrame,
    model_file: str,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `samples` distinct encodings of each full `text`, without replacement.

    Each output row has `doc_id`, the `sample` index in draw order, the token `ids`, the encoding's
    natural `log_probability`, and whether decoding reproduces the text (`round_trip`).
    `log_inclusion` is the log probability that the encoding is among those sampled; probability
    divided by inclusion probability gives unbiased importance weights. A smaller `alpha` gives
    more diverse encodings. Results depend only on `seed`, `doc_id` and the text, not on
    partitioning or task retries.

    A text with at most `samples` encodings returns them all, each with inclusion probability one.
    A null or empty text has a single empty encoding. Duplicate rows get identical samples, and a
    null id is treated like any other key. Other columns are ignored, and empty input returns no
    rows.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")
    definition = broadcast_tokenizer(docs.sparkSession, model_file)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, size=_BYTES_PER_LATTICE):
            yield from _encode_slice(
                batch, _load_model(definition.value), samples, alpha
            )

    row_seed = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 1).alias("seed")
    texts = docs.select("doc_id", text_or_empty(), row_seed)
    return map_batches(
        texts, encode_batches, f"doc_id {texts.dtypes[0][1]}, {_SAMPLE_SCHEMA}"
    )


def decode_ids(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` into a `text` column, replacing any existing column of that name.

    A null array decodes to null and an empty array to an empty string. Control ids are skipped, a
    null or unknown id decodes to U+2047 with a space on each side, and invalid UTF-8 bytes become
    U+FFFD.
    """
    definition = broadcast_tokenizer(df.sparkSession, model_file)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _load_model(definition.value).decode(batch["row"].field("ids"))
            yield batch.append_column("text", texts)

    columns = [name for name in df.columns if name != "text"]
    packed = df.select(
        struct([qualified_column(df, name) for name in columns]).alias("row")
    )
    schema = StructType([*packed.schema, StructField("text", BinaryType())])
    text = make_valid_utf8(col("text").cast("string"))
    return map_batches(packed, decode_batches, schema).select(
        "row.*", text.alias("text")
    )


class _PathPosition(NamedTuple):
    """A path's position after `step` pieces. `surprise` is their negative log probability."""

    step: int
    word: int
    node: int
    surprise: float


class _PathSet(NamedTuple):
    """Paths that match `path` up to `start` and branch off before `stop`.

    `barred` lists the pieces excluded at the branch point.
    """

    path: np.ndarray
    start: _PathPosition
    stop: _PathPosition
    barred: tuple[int, ...] = ()


class _AStarSearch:
    """Gumbel-perturbed A* search over one text, represented by the start node of each word."""

    def __init__(self, lattice: Lattice, words: np.ndarray, rng: np.random.Generator):
        self._lattice = lattice
        self._words = words
        self._dice = rng
        self._agenda: list[tuple[float, int, _PathSet]] = []
        self._offers = count()

    def run(self, walks: Sequence[np.ndarray]) -> list[tuple[np.ndarray, float, float]]:
        """Return one path's ids, log probability and log inclusion per independent random walk.

        The path with a set's maximum perturbed score is an ordinary sample from that set: the word
        where it branches off is sampled here, and the remaining words come from the walk.
        """
        lattice = self._lattice
        results = []
        prefix = np.empty(0, np.int32)
        if not len(self._words):
            return [(prefix, 0.0, 0.0)]
        log_total = lattice.onward.take(self._words).sum().item()
        score, suffix_start, branch = (
            self._dice.gumbel(),
            _PathPosition(0, 0, self._words.item(0), 0.0),
            None,
        )
        for walk in walks:
            if results:
                if not self._agenda:
                    break
                cost, _, path_set = heappop(self._agenda)
                score = -cost
                branch = self._split(score, path_set)
                excluded = (*path_set.barred, path_set.path.item(branch.step))
                prefix = np.concatenate(
                    [path_set.path[: branch.step], self._finish_word(branch, excluded)]
                )
                suffix_start = self._after(branch, prefix)
            suffix = walk[sum(lattice.model.lengths.take(prefix).tolist()) :]
            path = np.concatenate([prefix, suffix.compress(suffix != NO_PIECE)])
            neg_log_prob = max(log_total - lattice.weights.take(path).sum().item(), 0.0)
            self._offer_stretch(
                score,
                path,
                suffix_start,
                _PathPosition(len(path), -1, -1, neg_log_prob),
            )
            if branch:
                edge_probs = self._open_edges(
                    branch.node, (*excluded, path.item(branch.step))
                )
                self._offer(
                    score,
                    _PathSet(path, branch, suffix_start, excluded),
                    sum(edge_probs.values()),
                )
            results.append((path, -neg_log_prob))
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        return [
            (ids, score, _log_inclusion_probability(score - threshold))
            for ids, score in results
        ]

    def _offer(self, bound: float, path_set: _PathSet, prob: float) -> None:
        """Push a path set onto the priority queue, with a perturbed score truncated at `bound`.

        `prob` is the set's probability conditional on reaching its start.
        """
        if prob > 0:
            score = math.log(prob) - path_set.start.surprise + self._dice.gumbel()
            cost = math.log1p(math.exp(-abs(score - bound))) - min(score, bound)
            heappush(self._agenda, (cost, next(self._offers), path_set))

    def _offer_stretch(
        self, bound: float, path: np.ndarray, start: _PathPosition, stop: _PathPosition
    ) -> None:
        """Enqueue the paths that branch off `path` between `start` and `stop`, if any."""
        if branch := self._next_fork(path, start, stop):
            prob = -math.expm1(branch.surprise - stop.surprise)
            self._offer(bound, _PathSet(path, branch, stop), prob)

    def _split(self, score: float, path_set: _PathSet) -> _PathPosition:
        """Sample the branch point of a set's best path and requeue the other branch points."""
        path, start, stop, _ = path_set
        if stop.step == start.step + 1:
            return start
        log_survival = math.log1p(
            self._dice.random() * math.expm1(start.surprise - stop.surprise)
        )
        branch = start
        after_branch = self._after(start, path)
        while after_branch.surprise <= start.surprise - log_survival:
            if not (next_branch := self._next_fork(path, after_branch, stop)):
                break
            branch = next_branch
            after_branch = self._after(next_branch, path)
        self._offer_stretch(score, path, start, branch)
        self._offer_stretch(score, path, after_branch, stop)
        return branch

    def _next_fork(
        self, path: np.ndarray, position: _PathPosition, stop: _PathPosition
    ) -> _PathPosition | None:
        """Return the first position in [`position`, `stop`) with multiple edges, or None."""
        while position.step < stop.step:
            if len(self._lattice.edges(position.node)) > 1:
                return position
            position = self._after(position, path)
        return None

    def _after(self, position: _PathPosition, path: np.ndarray) -> _PathPosition:
        lattice, (step, word, node, neg_log_prob) = self._lattice, position
        piece = path.item(step)
        target = node + lattice.model.lengths.item(piece)
        if not lattice.edges(target) and word + 1 < len(self._words):
            word, target = word + 1, self._words.item(word + 1)
        return _PathPosition(
            step + 1, word, target, neg_log_prob - lattice.log_share(node, piece)
        )

    def _finish_word(
        self, branch: _PathPosition, excluded: tuple[int, ...]
    ) -> np.ndarray:
        """Sample pieces from `branch` to the end of its word; the first is never in `excluded`."""
        node, pieces = branch.node, []
        while edge_probs := self._open_edges(node, () if pieces else excluded):
            draw = self._dice.random() * sum(edge_probs.values())
            for piece, prob in edge_probs.items():
                if (draw := draw - prob) < 0:
                    break
            pieces.append(piece)
            node += self._lattice.model.lengths.item(piece)
        return np.array(pieces, np.int32)

    def _open_edges(self, node: int, excluded: tuple[int, ...]) -> dict[int, float]:
        """Return the probability of each outgoing edge of `node` that is not in `excluded`."""
        edges = self._lattice.edges(node)
        log_prob = self._lattice.log_share
        return {
            piece: math.exp(log_prob(node, piece))
            for piece in edges
            if piece not in excluded
        }


def _log_inclusion_probability(margin: float) -> float:
    """Return log P(score + Gumbel noise > threshold), where `margin` is score - threshold."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))


def _encode_slice(
    batch: pa.RecordBatch, model: PieceModel, samples: int, alpha: float
) -> Iterator[pa.RecordBatch]:
    prefixed_texts = [
        text and b" " + text for text in batch["text"].cast(pa.binary()).to_pylist()
    ]
    text_offsets = np.cumsum([0, *map(len, prefixed_texts)])
    word_starts, words = _words(b"".join(prefixed_texts), text_offsets)
    lattice = Lattice(model, words.dictionary, alpha)
    nodes = lattice.word_nodes.take(words.indices.to_numpy())
    for start, end in iter_chunk_bounds(np.diff(text_offsets), _BYTES_PER_WALK):
        chunk, offsets = batch[start:end], text_offsets[start : end + 1]
        word_bounds, sizes = (
            word_starts.searchsorted(offsets),
            np.diff(offsets).tolist(),
        )
        chunk_words = slice(word_bounds[0], word_bounds[-1])
        word_offsets = word_starts[chunk_words] - offsets[0]
        rngs = [np.random.default_rng(seed) for seed in chunk["seed"].to_pylist()]
        uniform_draws = [
            rng.random((samples, size), np.float32) for rng, size in zip(rngs, sizes)
        ]
        walks = [
            lattice.walk(nodes[chunk_words], word_offsets, draws)
            for draws in np.hstack(uniform_draws)
        ]
        samples_by_row = [
            _AStarSearch(lattice, nodes[word_slice], rng).run(
                [walk[byte_slice] for walk in walks]
            )
            for rng, word_slice, byte_slice in zip(
                rngs, _iter_slices(word_bounds), _iter_slices(offsets - offsets[0])
            )
        ]
        yield _build_sample_batch(chunk, samples_by_row, model)


def _iter_slices(offsets: np.ndarray) -> Iterator[slice]:
    return (slice(*bounds) for bounds in pairwise(offsets.tolist()))


def _build_sample_batch(
    batch: pa.RecordBatch, samples_by_row: list[list], model: PieceModel
) -> pa.RecordBatch:
    records = (
        (row, i, *sample)
        for row, samples in enumerate(samples_by_row)
        for i, sample in enumerate(samples)
    )
    row_indices, sample_indices, ids, log_probabilities, log_inclusions = map(
        list, zip(*records)
    )
    ids = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]), np.concatenate(ids))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "sample": pa.array(sample_indices, pa.int32()),
            "ids": ids,
            "log_probability": log_probabilities,
            "log_inclusion": log_inclusions,
            "round_trip": pc.equal(
                model.decode(ids), batch["text"].cast(pa.binary()).take(row_indices)
            ),
        }
    )


def _words(
    texts: bytes, text_offsets: np.ndarray
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split concatenated texts into words with their leading spaces; return (offsets, words)."""
    is_space = np.frombuffer(texts, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(texts) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(texts)]
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return offsets[:-1], words.dictionary_encode()


@lru_cache(maxsize=1)
def _load_model(definition: bytes) -> PieceModel:
    return PieceModel(definition)
