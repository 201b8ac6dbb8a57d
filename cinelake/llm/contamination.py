"""Benchmark passages inside documents, found by winnowed fingerprints.

Words are hashed, and every run of K words (a k-gram) too.  Of each window of W
consecutive k-grams only the one with the least hash is kept as a fingerprint.  A shared
span of K + W - 1 words holds a whole window, whose fingerprint is then the same on both
sides: no such span is missed.  Documents and benchmark items are joined on fingerprints,
and each hit is extended to both sides, word by word, as far as the two texts agree.  It
counts if the agreeing words fill a span.

An item shorter than a span has one fingerprint, the hash of all its words, and documents
are searched for runs of that size.

A fingerprint carries the words around it, so extending needs neither text again.  Before
the join, document fingerprints that no item has are dropped by a bit table of fixed size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.filters import HashFilter
from cinelake.llm.words import LETTERS_AND_DIGITS, Words, gram_hashes, split_words, text_runs

SPAN = 10
K = 5
W = SPAN - K + 1
REACH = SPAN - K  # words that a hit can be extended by to one side

_MARKS = "struct<n_words: long, prints: array<struct<size: int, print: long, at: int, around: array<long>>>>"


def _winnow(at: np.ndarray, grams: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Indexes of the k-grams that are least in some window of W; the last one wins a tie."""
    size = max(len(grams) - W + 1, 0)
    least, where = grams[:size].copy(), np.arange(size)
    for k in range(1, W):
        lower = np.flatnonzero(grams[k : k + size] <= least)
        least[lower], where[lower] = grams[lower + k], lower + k
    return np.unique(where[row[at[:size]] == row[at[W - 1 : W - 1 + size]]])


def _fingerprints(words: Words, sizes: list[int], whole_rows: bool, known: HashFilter | None) -> list[np.ndarray]:
    """Columns row, size, print, at and around, in order of rows.

    `sizes` are those of short items; with `whole_rows` only rows of that many words count.
    """
    padded = np.concatenate([np.zeros(REACH, np.uint64), words.hash, np.zeros(SPAN, np.uint64)])
    of_row = np.concatenate([np.full(REACH, -1), words.row, np.full(SPAN, -1)])
    parts = []
    for size in [0, *sizes]:  # 0: winnowed k-grams
        at, grams = gram_hashes(words.hash, words.row, size or K)
        pick = slice(None) if size else _winnow(at, grams, words.row)
        if size and whole_rows:
            pick = words.counts[words.row[at]] == size
        at, grams = at[pick], grams[pick]
        if known:
            pick = known.may_hold(grams)
            at, grams = at[pick], grams[pick]
        row, near = words.row[at], at[:, None] + np.arange(K + 2 * REACH)
        around = np.where(of_row[near] == row[:, None], padded[near], np.uint64(0))
        parts.append([row, np.full(len(at), size), grams, at - words.first[row], around])
    columns = [np.concatenate(c) for c in zip(*parts)]
    order = np.argsort(columns[0], kind="stable")
    return [c[order] for c in columns]


def _marks(text: Column, sizes: list[int], whole_rows: bool = False, known: HashFilter | None = None) -> Column:
    """The number of words of a text and its fingerprints."""

    @F.arrow_udf(_MARKS)
    def marks(texts: pa.Array) -> pa.Array:
        counts, found = [], []
        for low, run in text_runs(texts):
            words = split_words(run, LETTERS_AND_DIGITS)
            counts.append(words.counts)
            columns = _fingerprints(words, sizes, whole_rows, known)
            found.append([columns[0] + low, *columns[1:]])
        if not found:
            return pa.array([], pa.struct([("n_words", pa.int64()), ("prints", pa.list_(pa.null()))]))
        row, size, prints, at, around = (np.concatenate(c) for c in zip(*found))
        wide = np.arange(len(row) + 1, dtype=np.int32) * around.shape[1]
        each = pa.StructArray.from_arrays(
            [
                pa.array(size.astype(np.int32)),
                pa.array(prints.view(np.int64)),
                pa.array(at.astype(np.int32)),
                pa.ListArray.from_arrays(wide, pa.array(around.ravel().view(np.int64))),
            ],
            ["size", "print", "at", "around"],
        )
        offsets = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        n_words = pa.array(np.concatenate(counts).astype(np.int64))
        return pa.StructArray.from_arrays([n_words, pa.ListArray.from_arrays(offsets, each)], ["n_words", "prints"])

    return marks(text)


def _agreeing(positions: list[int]) -> Column:
    """How many words at `positions` of both surroundings agree before the first that differs."""
    agreed = F.lit(len(positions))
    for n, i in reversed(list(enumerate(positions))):
        ours, theirs = F.col("around")[i], F.col("theirs")[i]
        agreed = F.when((ours == theirs) & (ours != 0), agreed).otherwise(n)
    return agreed


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The words of `docs` (doc_id, text) that lie in passages of `benchmark` (item_id, text).

    A passage is any SPAN consecutive words of an item, or the whole of a shorter one.
    Words are runs of letters and digits, upper and lower case alike; a null text has none.

    Returns one row for every row of `docs`, repeated ones too: doc_id, n_words, n_hit
    (words inside a passage), items (sorted ids, as strings, of the items found) and spans
    (first and last word of each place where the texts agree).  Items without an id are
    left out, and other columns are not read.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    theirs = (
        items.select("item_id", F.explode(_marks(F.col("text"), list(range(1, SPAN)), True)["prints"]).alias("p"))
        # An item of a span or more is found by its k-grams, a shorter one by its only print.
        .select("item_id", "p.size", "p.print", F.col("p.around").alias("theirs"))
        .distinct()
    )
    # At most SPAN - 1 sizes.
    sizes = sorted(r["size"] for r in theirs.where("size > 0").select("size").distinct().collect())
    marked = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        _marks(F.col("text"), sizes, known=HashFilter(theirs.select("print"))).alias("m"),
    )
    # Every row also gets an entry of size -1, which meets no item.
    head = F.struct(
        F.lit(-1).alias("size"),
        F.xxhash64("doc_id", "text_key").alias("print"),
        F.lit(0).alias("at"),
        F.lit(None).cast("array<bigint>").alias("around"),
    )
    ours = marked.select(
        "doc_id", "text_key", "m.n_words", F.explode(F.concat(F.array(head), F.col("m.prints"))).alias("p")
    ).select("doc_id", "text_key", "n_words", "p.*")
    left = _agreeing(list(range(REACH - 1, -1, -1)))
    right = _agreeing(list(range(REACH + K, 2 * REACH + K)))
    hits = ours.join(theirs, ["size", "print"], "left").select(
        "doc_id", "text_key", "n_words", "size", "at", "item_id",
        F.when(F.col("size") > 0, 0).otherwise(left).alias("left"),
        F.when(F.col("size") > 0, F.col("size")).otherwise(right + K).alias("right"),
    )
    counts = F.col("item_id").isNotNull() & ((F.col("size") > 0) | (F.col("left") + F.col("right") >= SPAN))
    span = F.struct((F.col("at") - F.col("left")).alias("first"), (F.col("at") + F.col("right") - 1).alias("last"))
    found = hits.groupBy("doc_id", "text_key", "n_words").agg(
        F.count(F.when(F.col("size") < 0, 1)).cast("int").alias("copies"),
        F.array_sort(F.collect_set(F.when(counts, F.col("item_id")))).alias("items"),
        F.array_sort(F.collect_set(F.when(counts, span))).alias("spans"),
    )
    places = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))))
    return found.select(
        F.explode(F.array_repeat("doc_id", F.col("copies"))).alias("doc_id"),
        "n_words",
        F.size(places).cast("long").alias("n_hit"),
        "items",
        "spans",
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """find_contamination with the items as a count and a digest of their ids."""
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
