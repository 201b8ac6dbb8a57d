"""Log-probabilities of texts under a hidden Markov model of their words.

A text is a chain of hidden states, each of which emits a word; an end mark closes it.
Every word belongs to a symbol: the OWN most frequent words have one each, others share
one by their last two bytes.  P(word | state) = P(symbol | state) * P(word | symbol).

 - P(word | symbol) comes from exact counts of all training words.  Each count is lowered
   by a discount, and what that frees is the chance of a word not seen in training.
 - States are trained by Baum-Welch.  Each partition adds up the expected counts of its
   texts under the current model; Spark sums them, and the next round starts from there.
 - The forward recursion over a whole text gives its exact probability.

Counts of the FREQUENT most frequent words go to every task.  Only rarer words are joined
with the vocabulary, which may be of any size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.chains import Chains
from cinelake.llm.words import FOLDED, Words, mix, split_words, text_runs
from cinelake.sources.scratch import materialize

STATES = 4
ROUNDS = 5
OWN = 1000
FORMS = 1024
FREQUENT = 65_536
END = np.uint64(0)  # the end mark's hash


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, form) of every token: the words of each row, then its end mark."""
    n_rows = len(words.counts)
    last = np.maximum(words.end - 1, 0)
    data = FOLDED[words.data]
    tail = data[last].astype(np.uint64) << np.uint64(8)
    tail |= np.where(words.end - words.start > 1, data[last - 1], 0).astype(np.uint64)
    form = (mix(tail) % np.uint64(FORMS)).astype(np.int16)
    at = words.first + words.counts
    row = np.insert(words.row, at, np.arange(n_rows))
    return row, np.insert(words.hash, at, END), np.insert(form, at, 0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, run in text_runs(batch.column(0)):
            _, hashes, forms = _with_ends(split_words(run))
            word, at, n = np.unique(hashes, return_index=True, return_counts=True)
            columns = [pa.array(word.view(np.int64)), pa.array(forms[at]), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "form", "n"])


class Vocabulary(NamedTuple):
    """What every task knows of the training words; its size is fixed."""

    words: np.ndarray  # hashes of the frequent words, sorted
    counts: np.ndarray
    symbols: np.ndarray  # symbol of each, OWN + form for those without their own
    form_tokens: np.ndarray  # tokens of each form
    form_unseen: np.ndarray  # the part of them kept for unseen words
    discount: float
    tokens: int
    size: int


def _learn_words(counts: DataFrame) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    whole = counts.agg(F.sum("n"), F.count("n"), F.sum((F.col("n") == 1).cast("int")), F.sum((F.col("n") == 2).cast("int")))
    tokens, size, ones, twos = (int(x or 0) for x in whole.first())
    discount = (ones + 1) / (ones + 2 * twos + 2)
    forms = counts.groupBy("form").agg(F.sum("n").alias("n"), F.count("n").alias("words")).toPandas()
    n, words = np.zeros(FORMS), np.zeros(FORMS)
    n[forms["form"]], words[forms["form"]] = forms["n"], forms["words"]
    own = top[:OWN]
    np.subtract.at(n, own["form"].to_numpy(), own["n"].to_numpy(float))
    np.subtract.at(words, own["form"].to_numpy(), 1.0)
    symbols = np.where(np.arange(len(top)) < OWN, np.arange(len(top)), OWN + top["form"].to_numpy())
    hashes = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    # One more word in each form keeps forms without words possible.
    return Vocabulary(
        hashes[order], top["n"].to_numpy(np.int64)[order], symbols[order].astype(np.int16),
        n + discount, (words + 1) * discount, discount, tokens, size,
    )


_MARKS = """row long, doc_id {id}, held_out boolean, n_tokens long, n_known long, base double, inner double,
    symbols binary, rare array<struct<word: long, form: int, times: int>>"""


def _mark(known: Vocabulary):
    """Everything about a text that needs no other word than the frequent ones."""

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, run in text_runs(batch.column("text")):
                row, hashes, form = _with_ends(split_words(run))
                n_rows = len(run)
                at = np.minimum(np.searchsorted(known.words, hashes), max(len(known.words) - 1, 0))
                found = known.words[at] == hashes if len(known.words) else np.zeros(len(hashes), bool)
                n = np.where(found, known.counts[at], 0) if len(known.words) else np.zeros(len(hashes), np.int64)
                symbol = np.where(found, known.symbols[at], OWN + form) if len(known.words) else OWN + form
                # A word that is not found counts as unseen; what the vocabulary knows of it is added later.
                of_form = np.where(found, n - known.discount, known.form_unseen[form]) / known.form_tokens[form]
                inner = np.where(symbol < OWN, 0.0, np.log10(np.maximum(of_form, 1e-300)))
                base = np.log10((n + 1) / (known.tokens + known.size + 1))
                total = lambda x: pa.array(np.bincount(row, x, n_rows))
                rare = np.flatnonzero(~found)
                rare = rare[np.lexsort((hashes[rare], row[rare]))]
                new = np.ones(len(rare), bool)
                new[1:] = (row[rare][1:] != row[rare][:-1]) | (hashes[rare][1:] != hashes[rare][:-1])
                first = np.flatnonzero(new)
                times, rare = np.diff(np.append(first, len(rare))), rare[first]
                each = pa.StructArray.from_arrays(
                    [
                        pa.array(hashes[rare].view(np.int64)),
                        pa.array(form[rare].astype(np.int32)),
                        pa.array(times.astype(np.int32)),
                    ],
                    ["word", "form", "times"],
                )
                offsets = pa.array(np.searchsorted(row[rare], np.arange(n_rows + 1)).astype(np.int32))
                cuts = np.searchsorted(row, np.arange(n_rows + 1)).tolist()
                symbol = symbol.astype(np.int16)
                part = batch.slice(low, n_rows)
                columns = {
                    **{c: part.column(c) for c in ("row", "doc_id", "held_out")},
                    "n_tokens": pa.array(np.diff(cuts)),
                    "n_known": total(found).cast(pa.int64()),
                    "base": total(base),
                    "inner": total(inner),
                    "symbols": pa.array([symbol[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    "rare": pa.ListArray.from_arrays(offsets, each),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return marks


class StateModel(NamedTuple):
    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray  # symbol x state


def _symbol_runs(batches: Iterator[pa.RecordBatch], size: int = 1 << 19) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(rows, tokens per row, symbols) of runs of texts."""
    for batch in batches:
        for low, run in text_runs(batch.column("symbols"), size):
            rows = run.to_pylist()
            yield batch.slice(low, len(run)), np.array([len(x) // 2 for x in rows]), np.frombuffer(b"".join(rows), np.int16)


def _expected(model: StateModel):
    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, step, emit = (np.zeros_like(x) for x in model)
        for _, counts, symbols in _symbol_runs(batches):
            chains = Chains(counts)
            symbols = symbols[chains.order]
            share, steps, starts, _ = chains.posterior(model.emit[symbols], model.step, model.start)
            start += starts
            step += steps
            for k in range(STATES):
                emit[:, k] += np.bincount(symbols, share[:, k], len(emit))
        flat = np.concatenate([start, step.ravel(), emit.ravel()])
        cell = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(flat[cell])], ["cell", "n"])

    return expected


def _first_guess(share: np.ndarray) -> StateModel:
    """States that last, each with its own leaning to half of the symbols."""
    rng = np.random.default_rng(7)
    emit = share[:, None] * rng.choice([0.5, 1.5], (len(share), STATES))
    step = np.full((STATES, STATES), 0.05 / (STATES - 1))
    np.fill_diagonal(step, 0.95)
    return StateModel(np.full(STATES, 1 / STATES), step, emit / emit.sum(0))


def train_states(symbols: DataFrame, share: np.ndarray) -> StateModel:
    """Baum-Welch over all rows of `symbols`; `share` is each symbol's part of all tokens."""
    model = _first_guess(share)
    for _ in range(ROUNDS):
        cells = symbols.mapInArrow(_expected(model), "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
        cells = cells.toPandas()  # one row for each parameter of the model
        flat = np.zeros(sum(x.size for x in model))
        flat[cells["cell"]] = cells["n"]
        start, step, emit = np.split(flat, [STATES, STATES + STATES**2])
        step = step.reshape(STATES, STATES) + 0.1
        emit = emit.reshape(-1, STATES) + share[:, None]
        model = StateModel((start + 0.1) / (start + 0.1).sum(), step / step.sum(1, keepdims=True), emit / emit.sum(0))
    return model


def _forward(model: StateModel):
    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, counts, symbols in _symbol_runs(batches):
            chains = Chains(counts)
            sums = chains.log_sums(model.emit[symbols[chains.order]], model.step, model.start) / np.log(10)
            names = [c for c in rows.schema.names if c != "symbols"]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), pa.array(sums)], [*names, "outer"])

    return forward


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every row of `docs` (doc_id, text), learnt from rows where `held_out` is not true.

    Words stand between ASCII white space, upper and lower case alike.  A null or empty
    text is just its end mark.  Returns doc_id, held_out, n_tokens (words and end mark),
    n_known (those seen in training), train_tokens, base_score (words drawn one by one from
    the training counts plus one) and score, both as log10 of the text's probability.
    Repeated rows give repeated results, and other columns are not read.
    """
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = texts.where("not held_out").select("text").mapInArrow(_count_words, "word long, form short, n long")
    counts = materialize(counts.groupBy("word", "form").agg(F.sum("n").alias("n")), "word-counts")
    known = _learn_words(counts)
    rows = texts.withColumn("row", F.monotonically_increasing_id())
    marks = _MARKS.format(id=docs.schema["doc_id"].dataType.simpleString())
    rows = materialize(rows.mapInArrow(_mark(known), marks), "word-symbols")

    share = np.full(OWN + FORMS, 0.5)
    np.add.at(share, OWN + np.arange(FORMS), known.form_tokens)
    np.add.at(share, known.symbols[known.symbols < OWN], known.counts[known.symbols < OWN])
    model = train_states(rows.where("not held_out").select("symbols"), share / share.sum())

    # What is known of rarer words: a count, and so another part of their form's tokens.
    unseen = F.element_at(F.split(F.lit(",".join(map(repr, known.form_unseen.tolist()))), ",").cast("array<double>"), F.col("form") + 1)
    rare = rows.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times")
    seen = counts.select(
        "word",
        F.log10(F.col("n") + 1).alias("base_gain"),
        (F.log10(F.col("n") - known.discount) - F.log10(unseen)).alias("gain"),
    )
    gains = rare.join(seen, "word").groupBy("row").agg(
        F.sum("times").alias("more"),
        F.sum(F.col("times") * F.col("base_gain")).alias("base_gain"),
        F.sum(F.col("times") * F.col("gain")).alias("gain"),
    )
    kept = rows.select("row", "doc_id", "held_out", "n_tokens", "n_known", "base", "inner", "symbols")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.drop("symbols").schema)
    whole = kept.mapInArrow(_forward(model), f"{schema}, outer double").join(gains, "row", "left")
    none = F.lit(0)
    return whole.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", none)).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("base_gain", none)).alias("base_score"),
        (F.col("outer") + F.col("inner") + F.coalesce("gain", none)).alias("score"),
    )
