"""Alignment of two tokenizers' tokens over the same text.

The tokens of each tokenizer tile the text's bytes.  Tokens that overlap belong together,
directly or through others, and such a group ends where tokens of both tokenizers end.
Groups are found by pointer jumping: every token points to the farthest-right token that it
overlaps, and all pointers are followed at once, each time twice as far, until they stand
still.  They then point to the last token of their group, which names it.

Corpus-wide, two token ids are linked as often as tokens with these ids overlap.  These
counts tell which id of one tokenizer stands for which of the other.
"""

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cinelake.llm.unit_encoder import sentencepiece_units, tokenizer_units
from cinelake.llm.words import byte_rows, take_runs, text_runs
from cinelake.sources.scratch import materialize

# Pairs of ids with more than one in COMMON of all links have their counts sent to every
# task; there are fewer than COMMON of them.
COMMON = 1 << 18
# Text that a task aligns at once, whole texts at least.
RUN_BYTES = 1 << 18
# Units whose ids a worker process remembers, for each tokenizer.
REMEMBERED = 100_000


class Spelling:
    """The bytes of every token id of a tokenizer."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self._first = np.cumsum(self.size) - self.size
        self._data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return take_runs(self._data, self._first[ids], self.size[ids])


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for the characters from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_spelling(definition: str) -> Spelling:
    """The spelling of a byte-level vocabulary in a tokenizers JSON definition."""
    parts, byte = json.loads(definition), _byte_characters()
    tokens = {i: bytes(map(byte.__getitem__, t)) for t, i in parts["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
    return Spelling([tokens.get(i, b"") for i in range(max(tokens) + 1)])


def piece_spelling(model: bytes) -> Spelling:
    """The spelling of a SentencePiece model: U+2581 is a space, <0x41> the byte 0x41."""
    pieces = SentencePieceProcessor(model_proto=model)
    return Spelling(
        [
            bytes([int(pieces.id_to_piece(i)[3:5], 16)])
            if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(pieces.get_piece_size())
        ]
    )


def terminals(a_end: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """The last token of the group of every token: those of `a` first, then those of `b`.

    `a_end` and `b_end` are the rising ends of two tilings of the same bytes.
    """
    n, m = len(a_end), len(b_end)
    a_start, b_start = (np.concatenate([[0], e[:-1]]) for e in (a_end, b_end))
    # Of two tokens that end together, the one of `b` is the farther.
    from_a = n + np.searchsorted(b_start, a_end) - 1
    reached = np.searchsorted(a_start, b_end) - 1
    from_b = np.where(a_end[reached] > b_end, reached, n + np.arange(m)) if n else np.zeros(0, np.int64)
    target = np.concatenate([from_a, from_b])
    while True:
        farther = target[target]
        if (farther == target).all():
            return target
        target = farther


def overlaps(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(token of `a`, token of `b`) of all pairs that overlap."""
    a_start, b_start = (np.concatenate([[0], e[:-1]]) for e in (a_end, b_end))
    first = np.searchsorted(b_end, a_start, "right")
    size = np.searchsorted(b_start, a_end) - first
    return np.repeat(np.arange(len(a_end)), size), take_runs(np.arange(len(b_end)), first, size)


@lru_cache(maxsize=1)
def _tools(definition: str, model: bytes):
    # Every task has a core of its own; threads would only take memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoders = tokenizer_units(definition, True, REMEMBERED), sentencepiece_units(model, REMEMBERED)
    return encoders, (byte_level_spelling(definition), piece_spelling(model))


def _same_bytes(spelled: np.ndarray, size: np.ndarray, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each row of `spelled`, cut into rows of `size` bytes, equals that of `data`, cut at `at`."""
    same = size == np.diff(at)
    kept = np.repeat(same, size)
    wrong = spelled[kept] != data[np.repeat(same, np.diff(at))]
    ends = np.cumsum(np.where(same, size, 0))
    missed = np.concatenate([[0], np.cumsum(wrong)])
    return same & (missed[ends] == missed[ends - np.where(same, size, 0)])


def _row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


class Alignment(NamedTuple):
    """The tokens of a run of texts, laid one behind the other, and their groups."""

    a: np.ndarray  # ids
    b: np.ndarray
    a_sizes: np.ndarray  # tokens of every group
    b_sizes: np.ndarray
    a_counts: np.ndarray  # tokens of every text
    b_counts: np.ndarray
    groups: np.ndarray  # groups of every text
    links: np.ndarray  # the ids of overlapping tokens: that of `a` in the upper half, that of `b` in the lower
    link_counts: np.ndarray

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written as `a1,a2|b1;a3|b2,b3`; empty without tokens."""
        n, m = len(self.a), len(self.b)
        a_last, b_last = np.cumsum(self.a_sizes) - 1, np.cumsum(self.b_sizes) - 1
        ids = np.empty(n + m, np.int64)
        ids[np.arange(n) + np.repeat(b_last + 1 - self.b_sizes, self.a_sizes)] = self.a
        ids[np.arange(m) + np.repeat(a_last + 1, self.b_sizes)] = self.b
        digits, first, size = _decimals(1 << int(ids.max(initial=1)).bit_length())
        text = take_runs(digits, first[ids], size[ids])
        ends = np.cumsum(size[ids])
        text[ends[a_last + b_last + 1 - self.b_sizes] - 1] = ord("|")
        text[ends[a_last + b_last + 1] - 1] = ord(";")
        raw = text.tobytes()
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(self.a_counts + self.b_counts)])].tolist()
        return [sha256(raw[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(cuts, cuts[1:])]


@lru_cache(maxsize=4)
def _decimals(top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every number below `top` as decimal digits and a comma: (bytes, first, size)."""
    size = np.array([len(str(i)) + 1 for i in range(top)], np.int64)
    return np.frombuffer(",".join(map(str, range(top))).encode() + b",", np.uint8), np.cumsum(size) - size, size


def align_texts(texts: pa.Array, definition: str, model: bytes) -> Alignment:
    """Align the tokens of all texts of an array; see align_tokens."""
    encoders, spellings = _tools(definition, model)
    filled = pc.fill_null(pc.not_equal(texts, ""), False)
    spaced = pc.if_else(filled, pc.binary_join_element_wise(" ", texts.cast(pa.string()), ""), "")
    data, at = byte_rows(spaced)
    sides = []
    sound = np.ones(len(texts), bool)
    for encoder, spelling in zip(encoders, spellings):
        ids, counts, _ = encoder(spaced)
        sound &= _same_bytes(spelling.spell(ids), _row_sums(spelling.size[ids], counts), data, at)
        sides.append((ids, counts))
    # Only texts that both tokenizers spell out keep their tokens.
    (a, a_counts), (b, b_counts) = [(ids[np.repeat(sound, n)], np.where(sound, n, 0)) for ids, n in sides]
    a_end, b_end = (np.cumsum(s.size[ids]) for s, ids in zip(spellings, (a, b)))
    last = terminals(a_end, b_end)
    groups = np.flatnonzero(last[len(a) :] == len(a) + np.arange(len(b)))
    a_sizes = np.bincount(np.searchsorted(groups, last[: len(a)] - len(a)), minlength=len(groups))
    of_a, of_b = overlaps(a_end, b_end)
    rows = lambda places, counts: np.diff(np.searchsorted(places, np.concatenate([[0], np.cumsum(counts)])))
    links = a[of_a].astype(np.int64) << 32 | b[of_b]
    return Alignment(
        a, b, a_sizes, np.diff(groups, prepend=-1), a_counts, b_counts, rows(groups, b_counts), links, rows(of_a, a_counts)
    )


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values))


def _aligned(docs: DataFrame, tokenizer_file: str, model_file: str, columns: dict[str, str], take) -> DataFrame:
    """doc_id and `columns` (name: type), which `take` gives for the alignment of a run of texts."""
    with open(tokenizer_file, encoding="utf-8") as f, open(model_file, "rb") as g:
        definition, model = f.read(), g.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, run in text_runs(batch["text"], RUN_BYTES):
                found = take(align_texts(run, definition, model))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(low, len(run)), *found], ["doc_id", *columns])

    types = {"doc_id": dict(docs.dtypes)["doc_id"]} | columns
    return docs.select("doc_id", "text").mapInArrow(align, ", ".join(f"{n} {t}" for n, t in types.items()))


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """doc_id, a, b, a_sizes and b_sizes of every row of `docs` (doc_id, text).

    `a` holds the ids that the byte-level tokenizer of `tokenizer_file` gives to the text
    with a space before it, `b` those of the SentencePiece model in `model_file`, which adds
    that space itself.  Group i has the next a_sizes[i] tokens of `a` and b_sizes[i] of `b`.
    Strings that look like special tokens are plain text.  A text that is null or empty, or
    whose tokens don't spell it out byte by byte, has no tokens.  Every row gives one row,
    repeated ones too; other columns are not read.  Both files are read on the driver.
    """

    def take(x: Alignment) -> list[pa.Array]:
        pairs = (x.a, x.a_counts), (x.b, x.b_counts), (x.a_sizes, x.groups), (x.b_sizes, x.groups)
        return [_lists(values.astype(np.int32), counts) for values, counts in pairs]

    return _aligned(docs, tokenizer_file, model_file, dict.fromkeys(["a", "b", "a_sizes", "b_sizes"], "array<int>"), take)


def link_counts(links: DataFrame) -> DataFrame:
    """(link, n, best) of every distinct value of `links` (link).

    `n` is how often it occurs, and `best` whether no other id of `a` overlaps its id of
    `b` more often.
    """
    total = links.groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    # One id of `b` has no more rows here than the other vocabulary has ids.
    same_b = Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF))
    return total.withColumn("best", F.col("n") == F.max("n").over(same_b))


def alignment_report(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """How well two tokenizers agree on every row of `docs`, with the tokens of align_tokens.

    Returns doc_id, the tokens n_a and n_b, their groups n_groups, the overlaps n_links,
    n_best of them with an id of `a` that overlaps the id of `b` most often in all of
    `docs`, and count_sum, the sum over the row's links of their pair's count.
    groups_sha256 is the SHA-256 of the groups in the form `a1,a2|b1;a3|b2,b3`.  A row
    without tokens has zeros and an empty string.
    """
    numbers = ["n_a", "n_b", "n_groups", "n_links"]

    def take(x: Alignment) -> list[pa.Array]:
        counts = [pa.array(c, pa.int64()) for c in (x.a_counts, x.b_counts, x.groups, x.link_counts)]
        return [*counts, pa.array(x.digests(), pa.string()), _lists(x.links, x.link_counts)]

    columns = dict.fromkeys(numbers, "long") | {"groups_sha256": "string", "links": "array<long>"}
    aligned = _aligned(docs, tokenizer_file, model_file, columns, take)
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.explode("links").alias("link"))
    pairs = materialize(link_counts(links), "token-links")
    enough = (pairs.agg(F.sum("n")).first()[0] or 0) / COMMON
    # Most links are of common pairs.  Those of rare ones look up their counts by a shuffle.
    common = F.broadcast(pairs.where(F.col("n") > enough))
    rare = links.join(common, "link", "left_anti").join(pairs.where(F.col("n") <= enough), "link")
    sums = F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum")
    counted = links.join(common, "link").groupBy("row").agg(*sums).unionByName(rare.groupBy("row").agg(*sums))
    counted = counted.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_best", "count_sum")))
    found = aligned.select("row", "doc_id", *numbers, "groups_sha256").join(counted, "row", "left")
    return found.select(
        "doc_id", *numbers, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256"
    )
