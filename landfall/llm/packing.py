"""Best-fit packing of token pieces into training sequences, planned on their length histogram.

In best-fit decreasing, pieces of equal length are interchangeable, as are sequences with equal
remaining capacity, so the algorithm can run on counts. The histogram has at most one row per
possible length regardless of corpus size, and the plan is a list of slot runs. Each piece is then
assigned a slot by its rank among the pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from landfall.llm.corpus import qualified_column
from landfall.operators.joins import BROADCAST_LIMIT_BYTES
from landfall.session import get_parallelism
from landfall.storage.scratch import materialize


class SlotRun(NamedTuple):
    """Slots for the pieces of one length with ranks in [`first_rank`, `end_rank`).

    Consecutive sequences each hold `per_sequence` contiguous slots, starting at `first_offset`.
    """

    slot_length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRun]:
    """Run best-fit decreasing on a histogram of piece lengths and yield the slot runs.

    Open sequences are grouped as (free capacity, first id, count). Each length adds at most three
    groups, so the running time depends on the capacity and not on the counts.
    """
    open_groups: list[tuple[int, int, int]] = []
    n_sequences = 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := n_pieces - rank:
            best_fit = bisect_left(open_groups, (length,))
            if best_fit < len(open_groups):
                free, first_id, count = open_groups.pop(best_fit)
            else:
                free = capacity
                first_id = n_sequences
                count = -(-remaining // (capacity // length))
                n_sequences += count
            # A sequence that receives a piece remains the best fit until it cannot hold another.
            per_seq = min(free // length, remaining)
            n_used = min(count, remaining // per_seq)
            yield SlotRun(
                length,
                rank,
                rank + n_used * per_seq,
                first_id,
                per_seq,
                capacity - free,
            )
            rank += n_used * per_seq
            insort(open_groups, (free - per_seq * length, first_id, n_used))
            if n_used < count:
                insort(open_groups, (free, first_id + n_used, count - n_used))


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have `doc_id`, `piece` and `length`.

    Sequences are packed by best-fit decreasing, are numbered from 0 and have no internal gaps.
    Pieces of equal length are assigned slots in hash order of `doc_id` and `piece`, so the result
    is deterministic. Duplicate rows and rows with a null id each get a slot. Existing `sequence_id`
    and `offset` columns are overwritten; other columns are preserved. Raises ValueError if a length
    is null or not between 1 and `capacity`. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    row_struct = struct(
        [qualified_column(pieces, name) for name in pieces.columns]
    ).alias("row")
    length = when(col("length").between(1, capacity), col("length")).alias("length")
    sort_hash = xxhash64("doc_id", "piece").alias("draw")
    pieces = materialize(pieces.select(length, sort_hash, row_struct))
    histogram = dict(pieces.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not from 1 to {capacity} tokens long"
        )
    schema = pa.schema([(name, pa.int64()) for name in SlotRun._fields])
    runs = pa.Table.from_pylist(
        [run._asdict() for run in plan_slots(histogram, capacity)], schema
    )
    join_hint = "broadcast" if runs.nbytes <= BROADCAST_LIMIT_BYTES else "merge"
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return (
        _rank_within_length(pieces)
        .join(spark.createDataFrame(runs).hint(join_hint), join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * slot_length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based rank within each length, ordered by the `draw` hash.

    The data is skewed towards full-length pieces, so each length is split into hash-range buckets
    to avoid sending it to a single task.
    """
    bucket_bits = get_parallelism(pieces.sparkSession).bit_length()
    pieces = pieces.withColumn("stretch", shiftright("draw", 64 - bucket_bits))
    keys = ["length", "stretch"]
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("stretch")) - col(
        "count"
    )
    offsets = pieces.groupBy(keys).count().select(*keys, offset.alias("before"))
    tiebreaker = xxhash64(col("row").cast("string"))
    local_rank = (
        row_number().over(Window.partitionBy(keys).orderBy("draw", tiebreaker)) - 1
    )
    return pieces.join(offsets.hint("merge"), keys).withColumn(
        "rank", col("before") + local_rank
    )
