"""A set of 64-bit hashes as a bit table of bounded size, to drop rows before a shuffle.

The table may let a foreign hash pass, but never drops one of its own, so what passes is
joined exactly afterwards.  Its size has a limit for any number of hashes, which is why it
may be sent to every task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 22
MOST_BITS = 27


class HashFilter:
    """2**BITS bits (512 KB), two of them for each hash."""

    def __init__(self, hashes: DataFrame):
        """`hashes` has one long column.  At most 2**BITS distinct cells reach the driver."""
        low, high = (F.shiftrightunsigned(F.col(hashes.columns[0]), s).bitwiseAND((1 << BITS) - 1) for s in (0, BITS))
        cells = hashes.select(F.explode(F.array(low, high)).alias("cell")).distinct()
        bits = np.zeros(1 << BITS, bool)
        bits[cells.toPandas()["cell"].to_numpy(np.int64)] = True
        self._packed = np.packbits(bits)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be in the set."""
        found = np.ones(len(hashes), bool)
        for shift in (0, BITS):
            cell = (hashes >> np.uint64(shift)) & np.uint64((1 << BITS) - 1)
            found &= (self._packed[cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7))).astype(np.uint8)) & 1 == 1
        return found


def keep_known(rows: DataFrame, column: str, hashes: DataFrame) -> DataFrame:
    """`rows` whose `column` may be among `hashes` (one long column), tested by built-in expressions.

    Every hash sets one bit.  There are 8 to 16 bits for each, but 2**MOST_BITS at most.  The
    table is one row, which Spark builds and sends to all tasks.
    """
    bits = min(max(hashes.count().bit_length() + 3, 10), MOST_BITS)
    cell = lambda h: h.bitwiseAND((1 << bits) - 1)
    # Each word of the table holds 64 cells.
    word, place = lambda h: F.shiftright(cell(h), 6).cast("int"), lambda h: cell(h).bitwiseAND(63).cast("int")
    one = F.col(hashes.columns[0])
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place(one))
    held = hashes.groupBy(word(one).alias("word")).agg(F.bit_or(bit).alias("held"))
    every = rows.sparkSession.range(1 << (bits - 6)).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("held"))
    held = held.union(every).groupBy("word").agg(F.bit_or("held").alias("held"))
    table = held.agg(F.array_sort(F.collect_list(F.struct("word", "held")))["held"].alias("table"))
    value = F.col(column)
    return rows.join(F.broadcast(table), F.getbit(F.get("table", word(value)), place(value)) == 1, "left_semi")
