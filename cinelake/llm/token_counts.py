"""Exact token counts at every word end of a text, kept so that no text is encoded again.

For tokenizers that drop white space, the tokens of a text are those of its words, so
counts follow the recurrence

  tokens(first i words) = tokens(first i - 1 words) + tokens(word i)

The prefix table holds that sum at every word end.  It answers how many tokens a cut text
has, and where to cut for a token budget, by looking it up.  A word is encoded once per
worker process, however often it occurs; the words not yet known are encoded as a batch.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm.words import Words, split_words, text_runs

# Words whose token counts a worker process remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


class WordTokenCounter:
    """Token counts of words under one tokenizer, each word encoded once."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if len(self._tokenizer.encode(" \n", add_special_tokens=False)):
            raise ValueError("this tokenizer keeps white space: its words can't be counted one by one")
        self._known: dict[int, int] = {}

    def counts(self, words: Words) -> np.ndarray:
        """Tokens of every word."""
        hashes, at, back = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        keys = hashes.tolist()
        new = [i for i, h in enumerate(keys) if h not in self._known]
        raw = words.data.tobytes()
        spans = zip(words.start[at[new]].tolist(), words.end[at[new]].tolist())
        encoded = self._tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in spans], add_special_tokens=False)
        self._known.update((keys[i], len(e)) for i, e in zip(new, encoded))
        return np.array([self._known[h] for h in keys], np.int32)[back]


@lru_cache(maxsize=2)
def _counter(definition: str) -> WordTokenCounter:
    return WordTokenCounter(definition)


def _definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def token_prefixes(text: Column, tokenizer_file: str) -> Column:
    """The prefix table of a text: an array of (end, tokens), one for each word.

    `end` is the word's last byte plus one and `tokens` the count of the text up to it.
    Words stand between ASCII white space.  Special strings in the text count as the
    tokenizer takes them; none are added.  A null or empty text has an empty table.
    `tokenizer_file` is a tokenizers JSON file, read on the driver.
    """
    definition = _definition(tokenizer_file)

    @F.arrow_udf("array<struct<end: int, tokens: int>>")
    def prefixes(texts: pa.Array) -> pa.Array:
        ends, sums, sizes = [], [], []
        for _, run in text_runs(texts):
            words = split_words(run, fold=False)
            tokens = np.cumsum(_counter(definition).counts(words))
            before = np.concatenate([[0], tokens])[words.first]
            at = np.concatenate([[0], np.cumsum(_byte_lengths(run))])
            sums.append(tokens - np.repeat(before, words.counts))
            ends.append(words.end - at[words.row])
            sizes.append(words.counts)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([*sizes, []]))]).astype(np.int32)
        fields = [np.concatenate([*x, []]).astype(np.int32) for x in (ends, sums)]
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(x) for x in fields], ["end", "tokens"]))

    return prefixes(text)


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of the whole text: the last entry of its prefix table, which isn't kept."""
    definition = _definition(tokenizer_file)

    @F.arrow_udf("long")
    def total(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.int64)
        for low, run in text_runs(texts):
            words = split_words(run, fold=False)
            sums = np.concatenate([[0], np.cumsum(_counter(definition).counts(words), dtype=np.int64)])
            out[low : low + len(run)] = sums[words.first + words.counts] - sums[words.first]
        return pa.array(out)

    return total(text)


def tokens_up_to(prefixes: Column, end: Column) -> Column:
    """Tokens of the whole words that lie in the text's first `end` bytes."""
    return F.coalesce(F.array_max(F.filter(prefixes, lambda p: p["end"] <= end))["tokens"], F.lit(0))


def cut_for_budget(prefixes: Column, budget: Column) -> Column:
    """The most bytes of the text, up to a word's end, that have no more than `budget` tokens."""
    return F.coalesce(F.array_max(F.filter(prefixes, lambda p: p["tokens"] <= budget))["end"], F.lit(0))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row of `docs` (doc_id, text).

    Every row gives one row, repeated ones too; other columns are not read.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), token_count(F.col("text"), tokenizer_file).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
