"""Toxic spans of texts, tagged by a linear-chain conditional random field.

A word's weight comes from the word itself and from its first bytes, so that new forms of
a known word are recognised.  One more weight says how much likelier a toxic word is after
another one.  Forward-backward sums give every word's probability of
being toxic in its whole text.  A text's score is that of its most toxic word.

Labels tell which documents are toxic, not which words.  Training words are therefore
labelled first: toxic are those words of toxic documents whose form is found in these so
much more often that chance can't explain it.

The model is fitted on the driver from at most TOXIC_SAMPLE + CLEAN_SAMPLE labelled
documents of no more than LONGEST bytes, chosen by a hash of their ids.  Every document
is scored whole.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.chains import Chains
from cinelake.llm.words import Words, mix, span_hashes, split_words, text_runs

TOXIC_SAMPLE, CLEAN_SAMPLE, LONGEST = 2_000, 6_000, 8_192
PREFIXES = (4, 5, 6)
WEIGHTS = 1 << 20
ODDS = 10
TURNS = 3
RARE = -6.0  # weight of being toxic for a word of which nothing is known
CLEAN, TOXIC = 0, 1


class SpanModel(NamedTuple):
    weights: np.ndarray  # of the hashed forms
    again: float  # of a toxic word after another one

    def chances(self, forms: np.ndarray, chains: Chains) -> np.ndarray:
        """The probability that each word is toxic, in the order of `chains`."""
        toxic = np.exp(np.clip(self.weights[forms].sum(1) + RARE, -30, 30))
        follow = np.exp([[0.0, 0.0], [0.0, self.again]])
        return chains.posterior(np.stack([np.ones(len(toxic)), toxic], 1), follow, np.array([1.0, 0.0]))[0][:, TOXIC]


def _forms(words: Words) -> np.ndarray:
    """Hashed forms of every word: itself and its beginnings."""
    hashes = [words.hash]
    for n, size in enumerate(PREFIXES, 1):
        begin = span_hashes(words.data, words.start, np.minimum(words.start + size, words.end))
        hashes.append(mix(begin + np.uint64(n)))
    return (np.stack(hashes, 1) % np.uint64(WEIGHTS)).astype(np.int32)


def _telling(forms: np.ndarray, word: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Whether each form is in toxic documents too often for chance.

    A form counts once for each word that it follows, so copies of a text add nothing.
    """
    before = np.where(np.diff(row, prepend=-1) > 0, np.uint64(0), np.roll(word, 1))
    n = np.zeros((2, WEIGHTS))
    for column in forms.T:
        context = mix(before + column.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        for tag in (CLEAN, TOXIC):
            at = np.flatnonzero(toxic[row] == tag)
            once = at[np.unique(context[at], return_index=True)[1]]
            n[tag] += np.bincount(column[once], minlength=WEIGHTS)
    whole, share = n.sum(0), n[TOXIC].sum() / n.sum()
    part = np.clip(n[TOXIC] / np.maximum(whole, 1), 1e-9, 1 - 1e-9)
    evidence = whole * (part * np.log(part / share) + (1 - part) * np.log((1 - part) / (1 - share)))
    return (part * (1 - share) > ODDS * share * (1 - part)) & (evidence > np.log(WEIGHTS) + 3)


def fit(texts: list[str], toxic: np.ndarray) -> SpanModel:
    """A model from labelled texts; without texts of both kinds it finds every word clean."""
    model = SpanModel(np.zeros(WEIGHTS), 0.0)
    if len(set(toxic.tolist())) < 2:
        return model
    runs = [split_words(run) for _, run in text_runs(pa.array(texts, pa.string()))]
    counts = np.concatenate([w.counts for w in runs])
    row = np.repeat(np.arange(len(counts)), counts)
    forms = np.concatenate([_forms(w) for w in runs])
    tags = _telling(forms, np.concatenate([w.hash for w in runs]), row, toxic)[forms].any(1) & (toxic[row] == TOXIC)

    # How much likelier a toxic word is after another one.
    after = np.roll(tags, 1) & (np.diff(row, prepend=-1) == 0)
    together, apart = (tags & after).sum() + 1, (tags & ~after).sum() + 1
    model = model._replace(again=float(np.log(together / (after.sum() + 2) * len(tags) / apart)))
    # Gradient ascent on the likelihood, run by run, every weight with its own step size.
    passed = np.full(WEIGHTS, 1e-6)
    ends = np.cumsum([len(w.row) for w in runs])
    for _ in range(TURNS):
        for words, end in zip(runs, ends):
            chains = Chains(words.counts)
            at = end - len(words.row) + chains.order
            rise = np.repeat(tags[at] - model.chances(forms[at], chains), forms.shape[1])
            rise = np.bincount(forms[at].ravel(), rise, WEIGHTS)
            passed += rise**2
            model.weights[:] += rise / np.sqrt(passed)
    return model._replace(weights=model.weights.astype(np.float32))


def _sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    pick = lambda toxic, n: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = F.broadcast(pick(TOXIC, TOXIC_SAMPLE).unionByName(pick(CLEAN, CLEAN_SAMPLE)))
    texts = docs.where(F.octet_length("text") <= LONGEST).select("doc_id", "text").join(chosen, "doc_id")
    rows = texts.select("text", "toxic").toPandas().drop_duplicates("text").sort_values("text")
    rows = rows.sample(frac=1, random_state=0)
    return rows["text"].tolist(), rows["toxic"].to_numpy(np.int64)


def tag_toxic(text: Column, model: SpanModel) -> Column:
    """(score, spans) of a text: its greatest chance of a toxic word, and the toxic runs of
    words as (start, end) in characters, end exclusive.  A text without words scores 0."""

    @F.arrow_udf("struct<score: double, spans: array<struct<start: int, end: int>>>")
    def tagged(texts: pa.Array) -> pa.Array:
        scores, found, sizes = [np.zeros(0)], [], [np.zeros(1, np.int64)]
        for _, run in text_runs(texts):
            words = split_words(run)
            chains = Chains(words.counts)
            chance = np.zeros(len(words.row))
            chance[chains.order] = model.chances(_forms(words)[chains.order], chains)
            score = np.zeros(len(run))
            np.maximum.at(score, words.row, chance)
            toxic = np.flatnonzero(chance >= 0.5)
            opens = np.ones(len(toxic), bool)
            opens[1:] = (np.diff(toxic) > 1) | (np.diff(words.row[toxic]) > 0)
            first, last = toxic[opens], toxic[np.roll(opens, -1)] if len(toxic) else toxic
            # Characters before each byte: bytes that continue one don't count.
            chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            begin = chars[words.row_start[words.row[first]]]
            found.append(np.stack([chars[words.start[first]] - begin, chars[words.end[last]] - begin], 1))
            scores.append(np.minimum(score, 1.0))
            sizes.append(np.bincount(words.row[first], minlength=len(run)))
        spans = np.concatenate([np.zeros((0, 2), np.int64), *found]).astype(np.int32)
        each = pa.StructArray.from_arrays([pa.array(spans[:, 0]), pa.array(spans[:, 1])], ["start", "end"])
        offsets = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
        lists = pa.ListArray.from_arrays(offsets, each)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), lists], ["score", "spans"])

    return tagged(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, score, predicted and spans of every row of `docs` (doc_id, text).

    `labels` (doc_id, toxic 0 or 1) are learnt from where `held_out` is not true; of
    labels that contradict each other the toxic one counts.  A null or empty text scores
    0.  Repeated rows give repeated results, and other columns are not read.
    """
    model = fit(*_sample(docs, labels.where(~F.coalesce(held_out, F.lit(False)))))
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), tag_toxic(F.col("text"), model).alias("t")
    ).select(
        "doc_id",
        "held_out",
        F.col("t.score").alias("score"),
        (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
        F.col("t.spans").alias("spans"),
    )
