"""Bounded samples of labelled documents, for fitting models on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def _highest_hash(share: float) -> int:
    """The 64-bit hash up to which this share of all hashes lies."""
    return min(int(share * 2**64) - 2**63, 2**63 - 1)


def sampled(rows: DataFrame, by: Column, max_rows: int) -> DataFrame:
    """At most `max_rows` rows, or all if there are no more, chosen by a hash of `by`, so reruns agree."""
    share = min(1.0, 0.95 * max_rows / max(rows.count(), 1))
    return rows.where(F.xxhash64(by) <= _highest_hash(share)).limit(max_rows)


def sampled_evenly(rows: DataFrame, by: Column, group: str, max_rows: int) -> DataFrame:
    """Like `sampled`, but with equally many rows of each value of the text column `group`, or all of a rare one.

    Rows without a value are left out, and of more than `max_rows` values the rarest.
    """
    sizes = rows.where(F.col(group).isNotNull()).groupBy(group).count().orderBy(F.desc("count"), group).limit(max_rows).collect()
    left, highest = 0.95 * max_rows, []
    for n_left in range(len(sizes), 0, -1):  # rarest first: what it lacks is shared among the others
        value, size = sizes[n_left - 1]
        taken = min(size, left / n_left)
        left -= taken
        highest.append((value, _highest_hash(taken / size)))
    limits = F.broadcast(rows.sparkSession.createDataFrame(highest, f"`{group}` string, _highest long"))
    return rows.join(limits, group).where(F.xxhash64(by) <= F.col("_highest")).select(*rows.columns).limit(max_rows)


def collected(rows: DataFrame) -> pa.Table:
    """The rows on the driver, in an order that does not depend on partitions."""
    table = rows.toArrow()
    return table.sort_by([(name, "ascending") for name in table.column_names]).combine_chunks()
