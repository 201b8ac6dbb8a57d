"""Secrets in texts: known forms by pattern, others by how random their characters look.

Two Markov models give the chance of each character after the one before it: one of random
strings, one of ordinary identifiers.  A long word is reported as a secret if the first
model explains it much better than the second one.  Both are trained from labelled words
by counting character pairs in one grouped aggregation.

Everything runs as built-in column expressions.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.sources.scratch import materialize

# kind: (pattern, group that holds the secret, least characters of that group)
KNOWN_FORMS = {
    "assign": (
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
# Strings of which a text with an assigned secret has one, in either case.
NAMES = ("passw", "secret", "token", "api")
RANDOM = "random"
LONG_WORD = r"[A-Za-z0-9+/_=-]{16,}"
# Natural logarithm of the likelihood ratio from which a word is a secret.
EVIDENCE = 10.0
ASCII = 128

_SPANS = "array<struct<start: int, end: int, value: string>>"


def _matches(text: Column, possible: Column, pattern: str, group: int = 0, least: int = 1) -> Column:
    """(start, end, value) of the matches of `pattern` whose `group` has `least` characters.

    `possible` is a test that is quicker than the pattern and true for every text with a match.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
    )

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["0"])
        end = start + F.length(part["1"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), part["2"].alias("value")))
        long = F.length(part["2"]) >= least
        return F.struct(end.alias("at"), F.when(long, F.concat(state["found"], span)).otherwise(state["found"]).alias("found"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add)["found"]
    return F.when(possible, found).otherwise(none)


def _possible(text: Column, kind: str) -> Column:
    if kind == "assign":
        folded = F.lower(text)
        return reduce(Column.__or__, (F.contains(folded, F.lit(name)) for name in NAMES))
    if kind == "access":
        return F.contains(text, F.lit("AKIA"))
    return text.rlike("[0-9a-f]{32}")


def _of_kind(matches: Column, order: int, kind: str) -> Column:
    return F.transform(
        matches,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")
        ),
    )


def known_secrets(text: Column) -> Column:
    """Secrets of the known forms, an array of (start, order, kind, end), sorted.

    Matches of one form don't overlap.  Positions count characters, `end` is exclusive.
    """
    parts = [
        _of_kind(_matches(text, _possible(text, kind), *form), n, kind)
        for n, (kind, form) in enumerate(KNOWN_FORMS.items())
    ]
    return F.array_sort(F.concat(*parts))


def _covered(spans: Column, word: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < word["end"]) & (word["start"] < s["end"]))


def mark_words(docs: DataFrame) -> DataFrame:
    """doc_id, known secrets and long words (start, end, value) of every row of `docs` (doc_id, text).

    Texts are read once, here; what is found in them is written and small.  A null or empty
    text has nothing.
    """
    text = F.coalesce("text", F.lit(""))
    long = text.rlike(LONG_WORD)
    return materialize(
        docs.select("doc_id", known_secrets(text).alias("known"), _matches(text, long, LONG_WORD).alias("words")),
        "secret-words",
    )


def labelled_words(marked: DataFrame) -> DataFrame:
    """(word, secret) for every long word of `marked`; secret if it lies in a known form."""
    return marked.select(F.explode("words").alias("w"), "known").select(
        F.col("w.value").alias("word"), _covered(F.col("known"), F.col("w")).alias("secret")
    )


def _pairs(word: Column) -> Column:
    """A number for each character and the one before it; the first one follows character 0."""
    codes = F.transform(F.regexp_extract_all(word, F.lit("."), F.lit(0)), F.ascii)
    before = F.slice(F.concat(F.array(F.lit(0)), codes), F.lit(1), F.length(word))
    return F.zip_with(before, codes, lambda b, c: b * ASCII + c)


def train(words: DataFrame) -> Column:
    """Log-likelihood ratios of all character pairs, from `words` (word, secret).

    Words are ASCII and not empty.  A model without words takes all characters as equally
    likely; without any words no ratio tells anything.
    """
    counts = words.select("secret", F.explode(_pairs(F.col("word"))).alias("pair")).groupBy("secret", "pair").count()
    pairs = {True: {}, False: {}}
    for row in counts.collect():  # at most two for each pair of ASCII characters
        pairs[row["secret"]][row["pair"]] = row["count"]
    letters = sorted({p % ASCII for kind in pairs.values() for p in kind})

    def logs(kind: dict[int, int], before: int) -> list[float]:
        n = [kind.get(before * ASCII + c, 0) + 0.5 for c in letters]
        return [math.log(x / sum(n)) for x in n]

    table = [0.0] * ASCII**2
    for before in [0, *letters]:
        for c, random, plain in zip(letters, logs(pairs[True], before), logs(pairs[False], before)):
            table[before * ASCII + c] = random - plain
    return F.split(F.lit(",".join(f"{x:.4g}" for x in table)), ",").cast("array<double>")


def randomness(word: Column, ratios: Column) -> Column:
    """Log-likelihood ratio of a word as a random string against an ordinary identifier."""
    return F.aggregate(_pairs(word), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))


def find_secrets(marked: DataFrame, ratios: Column) -> DataFrame:
    """doc_id, known and random of every row of `marked`, which mark_words gives.

    `known` holds the secrets of the known forms, `random` the long words outside of them
    that look random, both as known_secrets gives them.  Repeated rows stay as they are.
    """
    words = F.filter(
        "words", lambda w: ~_covered(F.col("known"), w) & (randomness(w["value"], ratios) >= EVIDENCE)
    )
    return marked.select("doc_id", "known", _of_kind(words, len(KNOWN_FORMS), RANDOM).alias("random"))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and spans of the secrets of every row, with models trained on `docs` itself."""
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    marked = mark_words(docs)
    return find_secrets(marked, train(labelled_words(marked))).select(
        "doc_id",
        *(count(kind) for kind in KNOWN_FORMS),
        F.size("random").cast("long").alias("n_random"),
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )
