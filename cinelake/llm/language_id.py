"""Language of texts by Bayesian fusion of what they say and where they come from.

 - The text: chances of its three-byte runs in each language, learnt from labelled texts.
   A flat distribution stands for what is no language.
 - The declared language, as a page's markup gives it.  How far it can be trusted is
   counted over all rows: how often each declaration goes with each language.
 - The host: languages of its other rows.  Few rows tell little, so a host is smoothed by
   its site, that one by its address suffix, and this by all rows.

Counts of declarations and hosts come from grouped aggregations, where a row has the
language that its text alone suggests.  A row's own count is left out of its priors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import FOLDED, byte_rows, text_runs
from cinelake.sources.scratch import materialize

CELLS = 1 << 14
# Runs overlap, so each counts for a third.
WEIGHT = 1 / 3
# Share of a text that may be anything: names, numbers, signs.
ANYTHING = 0.2
# Rows of the wider level that a site or host is smoothed with.
SMOOTHING = 5.0
# Prior chance that a text is in no language.
NO_LANGUAGE = 1e-3
# Labels of the host name, from its end, that make up each level; 0: all of them.
LEVELS = (1, 2, 0)


class TextModel(NamedTuple):
    languages: list[str]
    gains: np.ndarray  # cell x language: log-likelihood ratio against the flat distribution


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell) of every run of three bytes, upper and lower case alike."""
    data, at = byte_rows(texts)
    data = FOLDED[data].astype(np.uint32)
    code = data[:-2] | data[1:-1] << 8 | data[2:] << 16 if len(data) > 2 else np.zeros(0, np.uint32)
    row = np.repeat(np.arange(len(texts)), np.diff(at))
    inside = np.flatnonzero(row[: len(code)] == row[2:])
    return row[inside], (code[inside] * np.uint32(2654435761) >> np.uint32(18)).astype(np.int32)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for low, run in text_runs(batch.column("text")):
            names, which = np.unique(batch.column("lang").slice(low, len(run)).to_pylist(), return_inverse=True)
            row, cell = _runs(run)
            found = np.bincount(which[row] * CELLS + cell, minlength=len(names) * CELLS).reshape(-1, CELLS)
            for name, n in zip(names.tolist(), found):
                counts[name] = counts.get(name, 0) + n
    for name, n in counts.items():
        cell = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(cell), pa.string()), pa.array(cell), pa.array(n[cell])], ["lang", "cell", "n"]
        )


def train(texts: DataFrame) -> TextModel:
    """A model from all rows of `texts` (text, lang) that have both."""
    labelled = texts.where("text is not null and lang is not null").select("text", "lang")
    counts = labelled.mapInArrow(_count_runs, "lang string, cell long, n long")
    counts = counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()  # CELLS rows a language at most
    languages = sorted(counts["lang"].unique())
    table = np.full((CELLS, len(languages)), 0.01)
    table[counts["cell"], np.searchsorted(languages, counts["lang"]) if languages else []] += counts["n"]
    return TextModel(languages, np.log((1 - ANYTHING) * table / table.sum(0) * CELLS + ANYTHING))


def text_evidence(text: Column, model: TextModel) -> Column:
    """Log-likelihood ratio of each language against none; all 0 for a null or very short text."""

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        size = len(model.languages)
        out = np.zeros((len(texts), size))
        for low, run in text_runs(texts):
            row, cell = _runs(run)
            for k in range(size):
                out[low : low + len(run), k] = np.bincount(row, model.gains[cell, k], len(run)) * WEIGHT
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * size, pa.array(out.ravel()))

    return evidence(text)


def _numbers(values: np.ndarray) -> Column:
    if not values.size:
        return F.array().cast("array<double>")
    return F.split(F.lit(",".join(map(repr, values.ravel().tolist()))), ",").cast("array<double>")


def identify_languages(rows: DataFrame, text: Column, declared: Column, host: Column, model: TextModel) -> DataFrame:
    """(row, language, chance, rejected) for every row of `rows`, where `row` is the row as given.

    `declared` may be a tag such as `en-US`; one that names no language of the model, or
    null, is evidence of its own.  `rejected` tells that the text is likelier to be in no
    language than in any; language is null then.  A null or empty text goes by its
    declaration and host.  A model without languages identifies and rejects nothing.
    """
    names = F.array(*map(F.lit, model.languages)).cast("array<string>")
    size = len(model.languages)
    name = F.lower(F.coalesce(host, F.lit("")))
    said = F.array_position(names, F.lower(F.regexp_extract(F.coalesce(declared, F.lit("")), "^[A-Za-z]+", 0)))
    seen = rows.select(
        F.struct("*").alias("row"),
        text_evidence(text, model).alias("text"),
        said.cast("int").alias("said"),
        *(F.substring_index(name, ".", -n if n else 1 << 30).alias(f"level{n}") for n in LEVELS),
    )
    best = lambda scores: F.array_position(scores, F.array_max(scores)).cast("int") - 1
    seen = seen.withColumn("own", F.when(F.array_max("text") > 0, best(F.col("text"))))

    one_of = F.array(*(F.count(F.when(F.col("own") == k, 1)) for k in range(size))).cast("array<double>")
    small = seen.groupBy("said", *(f"level{n}" for n in LEVELS)).agg(one_of.alias("n"))
    # Groups without a language go here: a filter on `own` would read every text once more, in a second worker process.
    small = materialize(small.where(F.array_max("n") > 0), "language-counts")
    total = F.array(*(F.sum(F.get("n", F.lit(k))) for k in range(size))).cast("array<double>")
    trust = np.full((size + 1, size), 0.5)
    for r in small.groupBy("said").agg(total.alias("n")).collect():  # one row a language, and one for none
        trust[r["said"]] += r["n"]
    prior = _numbers(trust.sum(0) / trust.sum())
    trust = _numbers(np.log(trust / trust.sum(0)))

    for n in LEVELS:
        # Written first, so that Spark knows its size and sends it to all tasks only if it is small.
        level = materialize(small.groupBy(f"level{n}").agg(total.alias(f"n{n}")), "language-hosts")
        seen = seen.join(level, f"level{n}", "left")
    for n in LEVELS:
        counts = F.coalesce(f"n{n}", F.array_repeat(F.lit(0.0), size))
        others = F.transform(counts, lambda c, k: c - F.when(F.col("own") == k, 1.0).otherwise(0.0))
        rest = F.aggregate(others, F.lit(SMOOTHING), lambda a, c: a + c)
        prior = F.transform(F.arrays_zip(prior, others), lambda p: (p["0"] * SMOOTHING + p["1"]) / rest)
    fused = F.transform("text", lambda t, k: t + F.log(F.get(prior, k)) + F.get(trust, F.col("said") * size + k))
    fused = seen.select("row", fused.alias("scores"))
    top = F.array_max("scores")
    # What no language says about the declaration: each is equally likely.
    none = F.lit(float(np.log(NO_LANGUAGE / (size + 1))))
    rest = F.aggregate("scores", F.exp(none - top), lambda a, s: a + F.exp(s - top))
    rejected = F.coalesce(top < none, F.lit(False))
    return fused.select(
        "row",
        F.when(~rejected, F.get(names, best(F.col("scores")))).alias("language"),
        F.when(~rejected, 1 / rest).alias("chance"),
        rejected.alias("rejected"),
    )


def page_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """page_id, language, chance and rejected of every row of `pages` (page_id, url, html)."""
    html = F.col("html")
    text = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>", " "), r"<[^>]*>|&#?\w+;", " ")
    declared = F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z-]+)""", 1)
    host = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    found = identify_languages(pages.select("page_id", "url", "html"), text, declared, host, train(labelled))
    return found.select(F.col("row.page_id").alias("page_id"), "language", "chance", "rejected")
