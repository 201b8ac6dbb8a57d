"""Groups of documents whose sets of word shingles overlap, by T-occurrence search.

A document links to those that share enough shingles with it.  If the threshold asks for T
of its n shingles, a partner is in at least one of the inverted lists of any n - T + 1 of
them, so the search merges the shortest lists only and probes the rest by binary search
in the candidates (DivideSkip):

 1. Count in how many documents each shingle occurs.  A shingle beyond COMMON of them has
    a long list.
 2. Take each set's n - T + 1 shingles of least rank: short lists first, then by hash.
    Equal sets are one entry.
 3. Merge the short lists.  A pair that none of them gives shares common shingles only, so
    it needs nearly all of both sets to be common.  Long lists give just the pairs whose
    numbers of common shingles allow that.
 4. Drop candidates whose parity bits show that too few shingles can be shared.
 5. Probe: count a candidate pair's shared shingles in their sorted sets.

Most sets have all they need of short lists in a small part of the hash range, so shingles
are first counted there.  The sets that have not are kept, and their other shingles are
counted among them: no other set is looked up by those.

A group of near copies would give a candidate pair for any two of them.  Therefore each
list first pairs its members with one leader only, the one with the fewest shingles of its
own.  After those links have joined groups, only members outside the leader's group are
paired with the list.  What is left out is joined already, and every link between different
groups is found.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from cinelake.llm.filters import HashFilter
from cinelake.llm.words import gram_hashes, mix, split_words, text_runs
from cinelake.operators.components import link_components
from cinelake.operators.skew import spread_join
from cinelake.sources.scratch import materialize

SHINGLE = 5
# Two sets link when PARTS * shared >= LINKED * united.
LINKED, PARTS = 4, 5
# Documents that may hold a shingle before its list is a long one.
COMMON = 64
# Every set's shingles below this hash are counted first: half as many again as most sets need.
COUNTED = np.uint64(int(1.5 * (1 - LINKED / PARTS) * 2**64))


def _shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every row's distinct shingles, sorted."""
    words = split_words(texts)
    parts = []
    for size in range(1, SHINGLE + 1):
        if size < SHINGLE and not (words.counts == size).any():
            continue
        at, grams = gram_hashes(words.hash, words.row, size)
        row = words.row[at]
        whole = slice(None) if size == SHINGLE else words.counts[row] == size
        parts.append((row[whole], grams[whole]))
    row, grams = (np.concatenate(c) for c in zip(*parts))
    order = np.lexsort((grams, row))
    row, grams = row[order], grams[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    return row[new], grams[new]


def _occurrences(batches):
    """(shingle, documents) of every run of texts, for the part of the hash range that is counted first."""
    for batch in batches:
        for _, run in text_runs(batch.column(0)):
            _, grams = _shingle_sets(run)
            shingles, n = np.unique(grams[grams < COUNTED], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n)], ["shingle", "n"])


def _parity_bits(grams: np.ndarray) -> bytes:
    """A bit for each cell of a table as wide as the set, set if its shingles there are odd in number."""
    width = max(64, 1 << int(len(grams)).bit_length())
    cells = np.bincount((grams % np.uint64(width)).astype(np.int64), minlength=width)
    return np.packbits(cells & 1, bitorder="little").tobytes()


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))


def _wanted(n: np.ndarray) -> np.ndarray:
    """How many lists of a set of n shingles hold every partner: n - T + 1."""
    return n - -(-LINKED * n // PARTS) + 1


def _signatures(text: Column, common: HashFilter) -> Column:
    """A text's set: its key, size, parity bits, and the lists to look it up in.

    `grams` holds the whole set instead if too few of its shingles below COUNTED are rare.
    """

    @F.arrow_udf("struct<key: long, n: int, rare: array<long>, bits: binary, grams: binary>")
    def signatures(texts: pa.Array) -> pa.Array:
        keys, sizes, rare, kept, bits, whole = [], [], [np.zeros(0, np.uint64)], [], [], []
        for _, run in text_runs(texts):
            row, grams = _shingle_sets(run)
            n = np.bincount(row, minlength=len(run))
            first = np.cumsum(n) - n
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams), dtype=np.uint64)])
            keys.append(mix(sums[first + n] - sums[first] + mix(n.astype(np.uint64))))
            sizes.append(n)
            short = (grams < COUNTED) & ~common.may_hold(grams)
            before = np.concatenate([[0], np.cumsum(short)])
            enough = before[first + n] - before[first] >= _wanted(n)
            pick = short & enough[row] & (before[:-1] - before[first][row] < _wanted(n)[row])
            rare.append(grams[pick])
            kept.append(np.bincount(row[pick], minlength=len(run)))
            for a, k, found in zip(first.tolist(), n.tolist(), enough.tolist()):
                bits.append(_parity_bits(grams[a : a + k]))
                whole.append(None if found or not k else grams[a : a + k].tobytes())
        flat = lambda parts, kind: np.concatenate([*parts, np.zeros(0, kind)]).astype(kind)
        return pa.StructArray.from_arrays(
            [
                pa.array(flat(keys, np.uint64).view(np.int64)),
                pa.array(flat(sizes, np.int32)),
                _lists(np.concatenate(rare), flat(kept, np.int32)),
                pa.array(bits, pa.binary()),
                pa.array(whole, pa.binary()),
            ],
            ["key", "n", "rare", "bits", "grams"],
        )

    return signatures(text)


@F.arrow_udf(ArrayType(LongType()))
def _counted_later(sets: pa.Array) -> pa.Array:
    """The shingles of whole sets that were not counted at first."""
    grams = [np.frombuffer(x.as_buffer(), np.uint64) for x in sets]
    grams = [g[g >= COUNTED] for g in grams]
    return _lists(np.concatenate([*grams, np.zeros(0, np.uint64)]), np.array([len(g) for g in grams], np.int32))


def _ranked(sets: Column, common: HashFilter, common_later: HashFilter) -> Column:
    """The lists to look a whole set up in, short and long ones, and how many of its shingles are common."""

    @F.arrow_udf("struct<rare: array<long>, long: array<long>, n_common: int>")
    def ranked(sets: pa.Array) -> pa.Array:
        rare, long, n_common = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], []
        for x in sets:
            grams = np.frombuffer(x.as_buffer() if x.is_valid else b"", np.uint64)
            held = np.where(grams < COUNTED, common.may_hold(grams), common_later.may_hold(grams))
            wanted = int(_wanted(np.array(len(grams)))) if len(grams) else 0
            rare.append(grams[~held][:wanted])
            long.append(grams[held][: wanted - len(rare[-1])])
            n_common.append(int(held.sum()))
        lists = [_lists(np.concatenate(x), np.array([len(g) for g in x[1:]], np.int32)) for x in (rare, long)]
        return pa.StructArray.from_arrays([*lists, pa.array(n_common, pa.int32())], ["rare", "long", "n_common"])

    return ranked(sets)


@F.arrow_udf(BooleanType())
def _may_link(n_a: pa.Array, bits_a: pa.Array, n_b: pa.Array, bits_b: pa.Array) -> pa.Array:
    """Whether two sets can link: every parity bit that differs stands for a shingle that only one has."""

    def possible(n: int, a: bytes, m: int, b: bytes) -> bool:
        short, long = sorted((a, b), key=len)
        wide = int.from_bytes(long, "little")
        for half in range(len(long).bit_length() - 1, len(short).bit_length() - 1, -1):
            shift = 8 << (half - 1)
            wide = (wide >> shift) ^ (wide & ((1 << shift) - 1))
        apart = (wide ^ int.from_bytes(short, "little")).bit_count()
        # united = (n + m + apart) / 2 and shared = (n + m - apart) / 2 at best.
        return PARTS * (n + m - apart) >= LINKED * (n + m + apart)

    return pa.array([possible(*x) for x in zip(*(c.to_pylist() for c in (n_a, bits_a, n_b, bits_b)))], pa.bool_())


def _sets(text: Column) -> Column:
    """The sorted shingle hashes of a text as bytes."""

    @F.arrow_udf("binary")
    def sets(texts: pa.Array) -> pa.Array:
        out = []
        for _, run in text_runs(texts):
            row, grams = _shingle_sets(run)
            cuts = np.searchsorted(row, np.arange(len(run) + 1)).tolist()
            out += [grams[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        return pa.array(out, pa.binary())

    return sets(text)


@F.arrow_udf(BooleanType())
def _linked(sets_a: pa.Array, sets_b: pa.Array) -> pa.Array:
    """Whether two sorted sets share enough: the smaller one is looked up in the larger one."""
    out = []
    for a, b in zip(sets_a, sets_b):
        few, many = sorted((np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)), key=len)
        at = np.minimum(np.searchsorted(many, few), len(many) - 1)
        shared = int(np.count_nonzero(many[at] == few))
        out.append(PARTS * shared >= LINKED * (len(few) + len(many) - shared))
    return pa.array(out, pa.bool_())


class _Sets:
    """The distinct shingle sets of a table and the means to verify pairs of them."""

    def __init__(self, docs: DataFrame, marked: DataFrame, common: HashFilter):
        self.docs, self.marked = docs, marked
        sets = marked.where("n > 0").select("key", "n", "rare", "bits", "grams").dropDuplicates(["key"])
        self.table = materialize(sets, "shingle-sets")
        whole = self.table.where("grams is not null")
        later = whole.select(F.explode(_counted_later("grams")).alias("shingle")).groupBy("shingle").count()
        self._ranks = (common, HashFilter(later.where(F.col("count") > COMMON).select("shingle")))

    def lists(self) -> DataFrame:
        """(shingle, key, n, most, own): the entries of all lists that sets are looked up in.

        `most` is how many shingles a set can share with a partner that only this list gives,
        `own` how many are not known to be common.
        """
        found = self.table.where("grams is null").select(F.explode("rare").alias("shingle"), "key", "n")
        found = found.select("*", F.col("n").alias("most"), F.col("n").alias("own"))
        ranked = self.table.where("grams is not null").select("key", "n", _ranked(F.col("grams"), *self._ranks).alias("r"))
        entry = lambda most: lambda s: F.struct(s.alias("shingle"), most.alias("most"))
        entries = F.concat(F.transform("r.rare", entry(F.col("n"))), F.transform("r.long", entry(F.col("r.n_common"))))
        own = (F.col("n") - F.col("r.n_common")).alias("own")
        ranked = ranked.select("key", "n", own, F.explode(entries).alias("e"))
        return found.unionByName(ranked.select("e.shingle", "key", "n", "e.most", "own"))

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of set keys that link."""
        side = lambda x: self.table.select(
            F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}")
        )
        sized = spread_join(spread_join(pairs, side("a"), ["a"]), side("b"), ["b"])
        likely = F.col("n_a") * PARTS >= F.col("n_b") * LINKED
        likely &= F.col("n_b") * PARTS >= F.col("n_a") * LINKED
        likely = sized.where(likely).where(_may_link("n_a", "bits_a", "n_b", "bits_b")).select("a", "b")
        likely = materialize(likely, "shingle-pairs")
        # Only the texts of sets in question are cut into shingles again.
        asked = likely.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        one_each = self.marked.groupBy("key").agg(F.min("text_key").alias("text_key"))
        wanted = asked.join(one_each, "key")
        held = HashFilter(wanted.select("text_key"))

        @F.arrow_udf("boolean")
        def may_be_asked(keys: pa.Array) -> pa.Array:
            return pa.array(held.may_hold(keys.to_numpy(zero_copy_only=False).view(np.uint64)))

        texts = self.docs.select("text", F.xxhash64("text").alias("text_key")).where(may_be_asked("text_key"))
        texts = texts.dropDuplicates(["text_key"]).join(wanted, "text_key")
        sets = materialize(texts.select("key", _sets(F.col("text")).alias("shingles")), "shingles")
        both = spread_join(likely, sets.select(F.col("key").alias("a"), F.col("shingles").alias("s")), ["a"])
        both = spread_join(both, sets.select(F.col("key").alias("b"), F.col("shingles").alias("t")), ["b"])
        return both.where(_linked("s", "t")).select("a", "b")


def _enough(most_a: str, n_a: str, most_b: str, n_b: str) -> Column:
    """Whether two sets can link if they share no more than `most` of either."""
    return (PARTS + LINKED) * F.least(most_a, most_b) >= LINKED * (F.col(n_a) + F.col(n_b))


def shingle_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `docs` (doc_id, text).

    A set holds the distinct runs of five words between ASCII white space, upper and lower
    case alike; a text of fewer words is one shingle.  Documents link when they share 80 of
    100 shingles that either has.  component_id is the least doc_id that links lead to, the
    document's own included.  A null, empty or blank text has no shingles and links with
    nothing.  Repeated rows stay as they are.  Rows without doc_id take part, but name no
    group.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    counts = docs.select("text").mapInArrow(_occurrences, "shingle long, n long")
    common = counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") > COMMON)
    common = HashFilter(common.select("shingle"))
    marks = _signatures(F.col("text"), common)
    marked = docs.select("doc_id", F.xxhash64("text").alias("text_key"), marks.alias("m"))
    marked = materialize(marked.select("doc_id", "text_key", "m.*"), "shingle-signatures")
    sets = _Sets(docs, marked, common)

    lists = sets.lists()
    first = F.min(F.struct("own", (-F.col("n")).alias("less"), "key", "most")).alias("first")
    leaders = lists.groupBy("shingle").agg(first, F.count(F.lit(1)).alias("held")).where("held > 1")
    leaders = leaders.select(
        "shingle", F.col("first.key").alias("b"), (-F.col("first.less")).alias("n_b"), F.col("first.most").alias("most_b")
    )
    shared = materialize(lists.drop("own").join(leaders, "shingle"), "shingle-lists")
    star = shared.where(_enough("most", "n", "most_b", "n_b") & (F.col("key") != F.col("b")))
    star = materialize(star.select(F.col("key").alias("a"), "b").distinct(), "shingle-pairs")
    links = materialize(sets.verified(star), "shingle-links")

    groups = link_components(links).withColumnsRenamed({"node": "key", "component": "own"})
    grouped = spread_join(shared, groups, ["key"], "left").withColumn("own", F.coalesce("own", "key"))
    grouped = materialize(grouped.select("shingle", "key", "n", "most", "own", "b"), "shingle-lists")
    # The leader's group has no unknown links within itself; members outside of it meet the whole list.
    led = grouped.where("key = b").select("shingle", F.col("own").alias("led"))
    grouped = spread_join(grouped.drop("b"), led, ["shingle"])
    outside = grouped.where("own != led").select(
        "shingle", F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("most").alias("most_b"), F.col("own").alias("own_b")
    )
    once = (F.col("own") == F.col("led")) | (F.col("key") < F.col("b"))
    rest = spread_join(grouped, outside, ["shingle"]).where(
        (F.col("own") != F.col("own_b")) & once & _enough("most", "n", "most_b", "n_b")
    )
    rest = materialize(rest.select(F.col("key").alias("a"), "b").distinct(), "shingle-pairs")
    links = links.unionByName(sets.verified(rest))

    least = marked.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("least"))
    named = least.join(link_components(links).withColumnRenamed("node", "key"), "key", "left")
    named = named.withColumn("component", F.coalesce("component", "key"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = spread_join(named, ids, ["component"]).select("key", "component_id")
    out = spread_join(marked.select("doc_id", "n", "key"), of_set, ["key"], "left")
    return out.select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
