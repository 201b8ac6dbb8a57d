"""Joins of a many-rows-per-key side to a one-row-per-key side that split hot keys.

A plain shuffle join sends every row of a key to one task, so a key holding a third of
the rows makes one task do a third of the work.  Here a key is hot when it alone holds
more rows than an even share of one shuffle partition.  Its rows are spread over
ceil(rows / share) salts by a hash of the whole row, and its single row on the other side
is copied once per salt.  Other keys keep salt 0.  The plan is the same at every size.

The hot-key list is found by a map-side-combined count per key and broadcast.  Its size
is bounded by construction: each hot key fills a partition's share, so there are no more
of them than shuffle partitions, and the copies added to the one side number at most
twice that.  The salt is a hash of the row's own values, so a recomputed task after a
lost executor puts every row under the same salt again.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.sources.scratch import shuffle_partitions

_PIECES, _SALT = "_hot_pieces", "_hot_salt"


def partition_share(many: DataFrame, rows: int | None = None) -> int:
    """Rows of `many` in one shuffle partition when they are spread evenly."""
    rows = many.count() if rows is None else rows
    return max(-(-rows // shuffle_partitions(many.sparkSession)), 1)


def hot_keys(many: DataFrame, keys: list[str], share: int) -> DataFrame:
    """(keys..., pieces) for keys holding more than `share` rows of `many`."""
    # A key with a NULL part matches nothing, so it is never hot.
    present = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    rows = F.count(F.lit(1))
    return (
        many.where(present)
        .groupBy(*keys)
        .agg(F.ceil(rows / F.lit(share)).cast("int").alias(_PIECES))
        .where(F.col(_PIECES) > 1)
    )


def spread_join(
    many: DataFrame, one: DataFrame, keys: list[str], how: str = "inner", rows: int | None = None
) -> DataFrame:
    """many JOIN one USING (keys), `one` holding at most one row per key.

    `how` is "inner" or "left" (every row of `many` kept).  `rows` is the row count of
    `many` when the caller already knows it (it is counted otherwise).
    """
    if how not in ("inner", "left"):
        raise ValueError("spread_join keeps the many side's rows: how is 'inner' or 'left'")
    hot = F.broadcast(hot_keys(many, keys, partition_share(many, rows)))
    many_s = many.join(hot, keys, "left").select(
        *many.columns,
        F.when(F.col(_PIECES).isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64(*[F.col(c) for c in many.columns]), F.col(_PIECES)))
        .cast("int")
        .alias(_SALT),
    )
    one_s = one.join(hot, keys, "left").select(
        *one.columns,
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_PIECES), F.lit(1)) - 1)).alias(_SALT),
    )
    return many_s.join(one_s, [*keys, _SALT], how).drop(_SALT)
