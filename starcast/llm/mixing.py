"""Interleave sources to match target weights using Pfair scheduling (Baruah et al., 1996).

Block ``j`` (zero-based) of a source with weight ``w`` can be scheduled in any slot from its release
time ``floor(j / w)`` (inclusive) to its deadline ``ceil((j + 1) / w)`` (exclusive). Each slot is
assigned to the released block with the earliest deadline. No deadline is ever missed, so after any
``t`` slots each source's block count differs from ``w * t`` by less than one.
"""

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.common.arrays import lengths_to_offsets
from starcast.llm.common.ordering import add_global_offsets
from starcast.llm.common.rows import Passengers
from starcast.llm.common.runtime import map_batches, stored

# Sentinel key in a weights mapping that treats all unlisted sources as a single source.
OTHER_SOURCES = ...
# Default number of documents per block. Each block comes from one source and fills one slot.
BLOCK_SIZE = 4
# Minimum corpus share for a source to get its own entry in `compute_capped_weights`. This limits
# the result to 10,000 named sources.
MIN_NAMED_SHARE = 1e-4

Weights = Mapping[object, float]
OUTPUT_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)

# Number of slots a task computes at a time. Bounds task memory and does not affect results.
_SLOTS_PER_RANGE = 2**16
_SCHEDULE_COLUMNS = ("_stream", "_turn", "release", "deadline", "slot")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_SIZE,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in an interleaved stream that matches ``weights`` throughout.

    ``weights`` maps ``source`` values to relative weights; None is a valid source. Each source's
    documents are shuffled by a hash of ``doc_id`` and ``seed``, then split into blocks of
    ``block_size`` documents. If ``size`` is given (e.g. a token count), weights and blocks are
    measured in that unit instead, and a document belongs to the block in which it starts. Null or
    negative sizes count as 0.

    Returns every input row with these columns added:

    - ``target_weight``: the source's share of the slots;
    - ``block``: the block index within the source, with its ``release``, ``deadline`` and ``slot``;
    - ``position``: the offset in the stream, in documents or in units of ``size``;
    - ``selected``: whether the slot comes before any source is exhausted. The selected rows are the
      largest mixture that the corpus can supply without repeating a document.

    Rows from a source with no weight have null scheduling columns and are not selected. Deadline
    ties go to the source listed first. Rows with duplicate or null ids are all scheduled, adjacent
    to each other in arbitrary order.

    Weights are not rounded. Tasks compute every slot up to the last deadline or the end of one
    period, whichever comes first, so a very small weight that extends both increases run time.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive.")
    spark = docs.sparkSession
    shares = to_integer_shares(list(weights.values()))
    period = max(sum(shares), 1)
    rows, passthrough = _with_size(docs, size)
    numbered = stored(rows.withColumn("_number", F.monotonically_increasing_id()))
    sort_keys = _with_source_index(numbered, list(weights)).select(
        "_number", "_stream", "_size", F.xxhash64("doc_id", F.lit(seed)).alias("_draw")
    )
    with_offsets = add_global_offsets(sort_keys, ["_stream", "_draw"], "_size")
    totals = dict(with_offsets.groupBy("_stream").sum("_size").collect())
    source_sizes = [totals.get(source, 0) for source in range(len(shares))]
    block_counts = [-(-source_size // block_size) for source_size in source_sizes]
    num_slots = _count_required_slots(shares, block_counts)
    schedule = _build_schedule(spark, shares, num_slots)

    sources = {
        "_stream": pa.array(range(len(shares)), pa.int64()),
        "_origin": pa.array(lengths_to_offsets(source_sizes)[:-1], pa.int64()),
        "_blocks": pa.array(block_counts, pa.int64()),
        # Clamp shares, which can overflow 64 bits. Any divisor above a source's block count gives
        # the same quotient and remainder.
        "_turns": pa.array(
            [min(s, n + 1) for s, n in zip(shares, block_counts)], pa.int64()
        ),
        "target_weight": pa.array([share / period for share in shares], pa.float64()),
    }
    sources = spark.createDataFrame(pa.table(sources)).filter("_turns > 0")
    first_missing = _with_slots(
        sources.withColumnRenamed("_blocks", "block"), schedule, num_slots
    )
    cutoff_slot = first_missing.agg(F.min("slot")).first()[0] or 0
    blocks = (
        with_offsets.join(F.broadcast(sources), "_stream")
        .withColumn("_place", F.expr("position - _origin"))
        .withColumn("block", F.expr(f"_place DIV {block_size}"))
    )
    scheduled = numbered.join(
        _with_slots(blocks, schedule, num_slots), "_number", "left"
    ).withColumns(
        {
            "target_weight": F.coalesce("target_weight", F.lit(0.0)),
            "position": F.col("slot") * block_size + F.col("_place") % block_size,
            "selected": F.coalesce(F.col("slot") < cutoff_slot, F.lit(False)),
        }
    )
    return passthrough.alight(scheduled, *OUTPUT_COLUMNS)


def select_mixture(
    docs: DataFrame, weights: Weights, size: Column | None = None, **options
) -> DataFrame:
    """Return the documents that ``mix_sources`` selects, in stream order, with the input schema."""
    rows, passthrough = _with_size(docs, size)
    scheduled = mix_sources(rows, weights, size=F.col("_size"), **options)
    return passthrough.alight(scheduled.filter("selected").orderBy("position"))


def compute_capped_weights(
    docs: DataFrame,
    max_share: float = 0.05,
    size: Column | None = None,
    block_size: int = 1,
) -> Weights:
    """Return weights proportional to source size, capped at ``max_share`` of the corpus size.

    If there are so few sources that an equal share exceeds ``max_share``, the equal share is used
    as the cap. Sources below ``MIN_NAMED_SHARE`` are pooled under ``OTHER_SOURCES``, which is not
    capped.

    Sizes are rounded up to whole blocks of ``block_size``. Pass the block size used for mixing so
    that every source under the cap is selected in full, including its final partial block.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive.")
    rows = _with_size(docs, size)[0].selectExpr(
        "string(source) AS source", "_size AS size"
    )
    total_size = rows.agg(F.sum("size")).first()[0]
    if not total_size:
        return {}
    source_sizes = rows.groupBy("source").agg(F.sum("size").alias("size"))
    named_sources = source_sizes.filter(
        F.col("size") >= MIN_NAMED_SHARE * total_size
    ).collect()
    named_sources.sort(key=lambda row: (row.source is None, row.source))
    pooled_size = total_size - sum(row.size for row in named_sources)
    cap = math.ceil(
        total_size * max(max_share, 1 / (len(named_sources) + bool(pooled_size)))
    )
    weights = {row.source: min(row.size, cap) for row in named_sources}
    weights |= {OTHER_SOURCES: pooled_size} if pooled_size else {}
    return {source: -(-weight // block_size) for source, weight in weights.items()}


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers proportional to ``weights``.

    Floats are converted from their decimal string form, so 0.1 is exactly 1/10.
    """
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative.")
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights) or 1
    shares = [weight / total for weight in exact_weights]
    period = math.lcm(*(share.denominator for share in shares))
    return [int(share * period) for share in shares]


def earliest_deadline_first(
    shares: Sequence[int], served: Sequence[int] | None = None, stop: int | None = None
) -> list[list[int]]:
    """Return each source's slots before ``stop``, which defaults to one period, ``sum(shares)``.

    To resume a schedule, pass the number of blocks already scheduled per source as ``served``.
    """
    period = sum(shares)
    served = list(served or [0] * len(shares))
    slots: list[list[int]] = [[] for _ in shares]
    pending = sorted(
        (_release_slot(served[source], share, period), source)
        for source, share in enumerate(shares)
        if share
    )
    released: list[tuple[int, int]] = []
    for slot in range(sum(served), period if stop is None else stop):
        while pending and pending[0][0] <= slot:
            _, source = heapq.heappop(pending)
            heapq.heappush(
                released,
                (_deadline_slot(served[source], shares[source], period), source),
            )
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        served[source] += 1
        heapq.heappush(
            pending, (_release_slot(served[source], shares[source], period), source)
        )
    return slots


def count_blocks_before(shares: Sequence[int], slot: int) -> list[int]:
    """Count each source's blocks scheduled before ``slot``, without simulating the schedule.

    Every block that is due has been scheduled. A source with a remainder has one more block that is
    released but not yet due, and the spare slots go to the highest-priority such blocks that fit.
    To find them, scan the releases in reverse: whenever the released blocks outnumber the remaining
    slots, the lowest-priority block is left unscheduled.
    """
    period = sum(shares)
    served = [slot * share // period for share in shares]
    unvisited = {source for source, share in enumerate(shares) if slot * share % period}

    def get_priority(source: int) -> tuple[int, int]:
        return -_deadline_slot(served[source], shares[source], period), -source

    def iter_releases_desc(source: int, num_blocks: int) -> Iterator[tuple[int, int]]:
        for block in reversed(range(num_blocks)):
            yield _release_slot(block, shares[source], period), source

    release_iters = [
        iter_releases_desc(source, due + (source in unvisited))
        for source, due in enumerate(served)
    ]
    releases = heapq.merge(*release_iters, reverse=True)
    candidates: list[tuple[int, int]] = []
    num_scheduled = 0
    # With one source left to visit, the spare slots are a tighter bound than any earlier release.
    while len(unvisited) > 1:
        release, source = next(releases)
        if source in unvisited:
            unvisited.remove(source)
            heapq.heappush(candidates, get_priority(source))
        if num_scheduled < slot - release:
            num_scheduled += 1
        else:
            heapq.heappop(candidates)
    for _, negated_source in heapq.nlargest(
        slot - sum(served), [*candidates, *map(get_priority, unvisited)]
    ):
        served[-negated_source] += 1
    return served


def _release_slot(block: int, share: int, period: int) -> int:
    return block * period // share


def _deadline_slot(block: int, share: int, period: int) -> int:
    return -(-(block + 1) * period // share)


def _count_required_slots(shares: Sequence[int], block_counts: Sequence[int]) -> int:
    """Return the number of slots needed to cover all blocks and the first missing block.

    The result is capped at one period, after which the schedule repeats.
    """
    period = sum(shares)
    weighted = [(count, share) for count, share in zip(block_counts, shares) if share]
    last_deadline = max(
        (_deadline_slot(count - 1, share, period) for count, share in weighted),
        default=0,
    )
    missing_deadline = min(
        (_deadline_slot(count, share, period) for count, share in weighted), default=0
    )
    return min(period, max(last_deadline, missing_deadline))


def _build_schedule(
    spark: SparkSession, shares: Sequence[int], num_slots: int
) -> DataFrame:
    """Return one row for each of the first ``num_slots`` slots, computed in independent ranges."""
    step = _SLOTS_PER_RANGE
    period = sum(shares)

    def schedule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            served = count_blocks_before(shares, start)
            slots = earliest_deadline_first(
                shares, served, min(start + step, num_slots)
            )
            rows = [
                (
                    source,
                    block,
                    _release_slot(block, share, period),
                    _deadline_slot(block, share, period),
                    slot,
                )
                for source, share in enumerate(shares)
                for block, slot in enumerate(slots[source], served[source])
            ]
            yield pa.record_batch(dict(zip(_SCHEDULE_COLUMNS, zip(*rows))))

    num_partitions = min(num_slots // step + 1, spark.sparkContext.defaultParallelism)
    schema = ", ".join(f"{name} long" for name in _SCHEDULE_COLUMNS)
    return stored(
        map_batches(
            spark.range(0, num_slots, step, num_partitions), schedule_ranges, schema
        )
    )


def _with_slots(blocks: DataFrame, schedule: DataFrame, num_slots: int) -> DataFrame:
    """Add the ``release``, ``deadline`` and ``slot`` of each ``block``."""
    keyed_blocks = blocks.withColumn("_turn", F.expr("block % _turns"))
    period_offset = F.expr("block DIV _turns") * num_slots
    return keyed_blocks.join(schedule, ["_stream", "_turn"]).withColumns(
        {name: period_offset + F.col(name) for name in ("release", "deadline", "slot")}
    )


def _with_size(docs: DataFrame, size: Column | None) -> tuple[DataFrame, Passengers]:
    doc_size = F.lit(1) if size is None else F.greatest(size, F.lit(0))
    rows, passthrough = Passengers.board(docs, "doc_id", "source")
    return (
        docs.select("*", doc_size.cast("long")).toDF(*rows.columns, "_size"),
        passthrough,
    )


def _with_source_index(rows: DataFrame, source_names: list) -> DataFrame:
    """Add each source's index in ``source_names`` as ``_stream``. Unweighted sources come last."""
    indices = {name: index for index, name in enumerate(source_names)}
    default_index = indices.pop(OTHER_SOURCES, len(source_names))
    table = pa.table(
        {
            "_name": pa.array(indices, pa.string()),
            "_stream": pa.array(indices.values(), pa.int64()),
        }
    )
    lookup = F.broadcast(rows.sparkSession.createDataFrame(table))
    join_condition = F.col("source").cast("string").eqNullSafe(F.col("_name"))
    return (
        rows.join(lookup, join_condition, "left")
        .drop("_name")
        .fillna({"_stream": default_index})
    )
