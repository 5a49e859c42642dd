"""Find frequent items (heavy hitters) in texts, in bounded memory and without a shuffle.

Each task builds a Misra-Gries summary of its partition. Merging summaries preserves their error
bound (Agarwal et al., 2012), so they are materialized and tree-merged until few remain.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from insightmill.llm.batches import iter_slices
from insightmill.sources import materialize

_SUMMARY_SCHEMA = "item binary, count long"
_SUMMARY_ARROW_SCHEMA = pa.schema({"item": pa.binary(), "count": pa.int64()})
_MERGE_FACTOR = 8


def find_frequent_items(
    texts: DataFrame,
    tokenize: Callable[[pa.Array], pa.Array],
    most: int,
    max_bytes: int,
) -> list[bytes]:
    """Split the single column of `texts` with `tokenize` and return up to `most` frequent items.

    Items longer than `max_bytes` are ignored. Of the rest, every item with a relative frequency
    above 1 / (`most` + 1) is included, regardless of row order and partitioning. Results are sorted
    by descending estimated frequency, which underestimates by at most that fraction. Empty input
    returns an empty list.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        item_arrays = (
            tokenize(chunk) for batch in batches for chunk in iter_slices(batch[0])
        )
        return _merge_counts(
            (_count_items(items, max_bytes) for items in item_arrays), most
        )

    summaries = materialize(
        texts.mapInArrow(summarize_partition, _SUMMARY_SCHEMA), "frequent"
    )
    while (num_partitions := math.ceil(summaries.count() / (_MERGE_FACTOR * most))) > 1:
        merged = summaries.coalesce(num_partitions).mapInArrow(
            partial(_merge_counts, most=most), _SUMMARY_SCHEMA
        )
        summaries = materialize(merged, "frequent")
    summary = _prune_counts(summaries.toArrow(), most)
    return summary.sort_by([("count", "descending"), ("item", "ascending")])[
        "item"
    ].to_pylist()


def _count_items(items: pa.Array, max_bytes: int) -> pa.RecordBatch:
    counts = pa.record_batch(
        pc.value_counts(items).flatten(), _SUMMARY_ARROW_SCHEMA.names
    )
    return counts.filter(pc.less_equal(pc.binary_length(counts["item"]), max_bytes))


def _merge_counts(
    counts: Iterable[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    summary = _SUMMARY_ARROW_SCHEMA.empty_table()
    for batch in counts:
        summary = pa.concat_tables(
            [summary, pa.table(batch).cast(_SUMMARY_ARROW_SCHEMA)]
        )
        if len(summary) > _MERGE_FACTOR * most:
            summary = _prune_counts(summary, most)
    yield from _prune_counts(summary, most).to_batches()


def _prune_counts(counts: pa.Table, most: int) -> pa.Table:
    """Sum counts by item, then decrement them all so that no more than `most` items remain."""
    items, sums = (
        counts.group_by("item", use_threads=False).aggregate([("count", "sum")]).columns
    )
    sums = sums.to_numpy()
    cutoff = np.partition(sums, -most - 1)[-most - 1] if len(sums) > most else 0
    return pa.table([items, sums - cutoff], schema=_SUMMARY_ARROW_SCHEMA).filter(
        sums > cutoff
    )
