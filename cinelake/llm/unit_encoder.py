"""Token ids of Arrow text batches, each distinct stretch of text encoded once.

A tokenizer that never joins a word to the space after it gives a text the ids of its
units, one after the other.  A unit is a word with the white space before it, or the
punctuation after a word.  Units are found and looked up column-wise; only those not seen
lately reach the tokenizer, in one batch.  What is remembered is bounded: when it is full,
the units used last stay.
"""

import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cinelake.llm.words import byte_rows, span_hashes, take_runs

# Bytes that surely end a character other than white space: printable ASCII, and all bytes
# beyond ASCII that end no Unicode space (0x85, 0x8A and so on end some).
_ENDS_WORD = np.zeros(256, bool)
_ENDS_WORD[33:127] = _ENDS_WORD[128:] = True
_ENDS_WORD[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_PUNCTUATION = bytes(b for b in range(33, 127) if not _LETTER[b])
# Units that go to a tokenizer as one text, with a special token between them.
_JOINED = 200
# Such texts that are encoded at once, on several threads.
_BATCH = 64


class UnitEncoder:
    """Encodes texts by their units.

    `encode` gives the ids of a list of units, one after the other, how many each has, and
    a row of marks for each, for example whether it failed a check.
    A unit begins at one of the bytes `spaces` where it follows a character that is no
    white space, and at one of the bytes `stops` after an ASCII letter.  Without either, a
    text is one unit.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]],
        spaces: bytes = b"",
        stops: bytes = b"",
        remembered: int = 250_000,
    ):
        self._encode = encode
        self._spaces, self._stops = np.zeros(256, bool), np.zeros(256, bool)
        self._spaces[list(spaces)] = self._stops[list(stops)] = True
        self._remembered = remembered
        # The known units by rising hash: the hash, the run of ids, and the batch that used it last.
        self._hash = np.zeros(0, np.uint64)
        self._first, self._size, self._used = (np.zeros(0, np.int64) for _ in range(3))
        self._ids = np.zeros(0, np.int32)
        self._marks = np.zeros((0, encode([])[2].shape[1]), bool)
        self._batch = 0

    def _forget(self) -> None:
        keep = np.sort(np.argsort(self._used, kind="stable")[-self._remembered // 2 :])
        self._ids = take_runs(self._ids, self._first[keep], self._size[keep])
        self._hash, self._size, self._used = self._hash[keep], self._size[keep], self._used[keep]
        self._marks = self._marks[keep]
        self._first = np.cumsum(self._size) - self._size

    def _learn(self, hashes: np.ndarray, units: list[str]) -> None:
        flat, size, marks = self._encode(units)
        place = np.searchsorted(self._hash, hashes)
        first = len(self._ids) + np.cumsum(size) - size
        self._hash = np.insert(self._hash, place, hashes)
        self._first = np.insert(self._first, place, first)
        self._size = np.insert(self._size, place, size)
        self._used = np.insert(self._used, place, self._batch)
        self._marks = np.insert(self._marks, place, marks, axis=0)
        self._ids = np.concatenate([self._ids, flat])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of all texts, ids of each text, whether it has a unit with each mark); a null text is empty."""
        data, at = byte_rows(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64), np.zeros((len(texts), self._marks.shape[1]), bool)
        opens = self._spaces[data]
        opens[1:] &= _ENDS_WORD[data[:-1]]
        opens[1:] |= self._stops[data[1:]] & _LETTER[data[:-1]]
        opens[at[:-1][at[1:] > at[:-1]]] = True
        start = np.flatnonzero(opens)
        end = np.append(start[1:], len(data))
        hashes, where, back = np.unique(span_hashes(data, start, end, fold=False), return_index=True, return_inverse=True)
        self._batch += 1
        if len(self._hash) > self._remembered or len(self._ids) > 16 * self._remembered:
            self._forget()
        place = np.searchsorted(self._hash, hashes)
        known = np.append(self._hash, np.uint64(0))[place] == hashes
        known &= place < len(self._hash)
        if not known.all():
            new = where[~known]
            raw = data.tobytes()
            self._learn(hashes[~known], [raw[a:b].decode() for a, b in zip(start[new].tolist(), end[new].tolist())])
            place = np.searchsorted(self._hash, hashes)
        self._used[place] = self._batch
        unit = place[back]
        size = self._size[unit]
        bounds = np.searchsorted(start, at)
        total = np.concatenate([[0], np.cumsum(size)])[bounds]
        before = np.zeros((len(unit) + 1, self._marks.shape[1]), np.int64)
        np.cumsum(self._marks[unit], axis=0, out=before[1:])
        marked = np.diff(before[bounds], axis=0) > 0
        return take_runs(self._ids, self._first[unit], size), np.diff(total), marked


def flat(encoded: list[list[int]], *marks: list[bool]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What an encoder of units returns, from a list of ids and one value of each mark per unit."""
    size = np.array([len(e) for e in encoded], np.int64)
    ids = np.fromiter((i for e in encoded for i in e), np.int32, int(size.sum()))
    return ids, size, np.array(marks, bool).reshape(len(marks), len(encoded)).T


def tokenizer_units(definition: str, special_as_text: bool = False, remembered: int = 250_000) -> UnitEncoder:
    """Encodes with a tokenizers JSON definition, without the ids that it adds to a text.

    The strings of special tokens in a text are these tokens, or plain text if
    `special_as_text`.  Byte-level tokenizers work by units, others get whole texts.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    parts = json.loads(definition)
    added = parts["added_tokens"]
    split = parts["pre_tokenizer"] or {}
    plain = not any(t["single_word"] or t["lstrip"] or t["rstrip"] or " " in t["content"] for t in added)
    by_units = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]

    def apart(units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokenizer.encode_special_tokens = special_as_text
        return flat([e.ids for e in tokenizer.encode_batch_fast(units, add_special_tokens=False)])

    if not (plain and by_units and added and not parts["normalizer"]):
        return UnitEncoder(apart, remembered=remembered)
    between, between_id = added[0]["content"], added[0]["id"]

    def joined(units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if any(between in u for u in units):
            return apart(units)
        tokenizer.encode_special_tokens = False
        texts = [between.join(units[i : i + _JOINED]) + between for i in range(0, len(units), _JOINED)]
        parts = (texts[i : i + _BATCH] for i in range(0, len(texts), _BATCH))
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [np.array(e.ids, np.int32) for part in parts for e in encode(part)]
        ids = np.concatenate([np.zeros(0, np.int32), *ids])
        ends = np.flatnonzero(ids == between_id)
        return ids[ids != between_id], np.diff(ends, prepend=-1)[: len(units)] - 1, np.zeros((len(units), 0), bool)

    inside = "".join(t["content"] for t in added).encode()
    return UnitEncoder(joined, b"\t\n\x0b\x0c\r ", bytes(set(_PUNCTUATION) - set(inside)), remembered)


def sentencepiece_units(model: bytes, remembered: int = 250_000) -> UnitEncoder:
    """Encodes texts that begin with a space, which stands for the one that the model adds."""
    processor = SentencePieceProcessor(model_proto=model)
    return UnitEncoder(lambda units: flat(encode_spaced(processor, units)), b" ", remembered=remembered)


def encode_spaced(processor: SentencePieceProcessor, units: list[str]) -> list[list[int]]:
    """The ids of units that begin with the space that the library would add."""
    # It puts no marker before an empty text, so a lone space is taken from a longer one.
    lone = processor.encode("a ")[len(processor.encode("a")) :]
    found = processor.encode([u[1:] for u in units], num_threads=1) if units else []
    return [lone if u == " " else e for u, e in zip(units, found)]
