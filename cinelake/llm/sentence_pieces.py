"""SentencePiece encoding and decoding through the tokenizers library.

The model file is a protobuf message.  Its pieces, scores, normaliser settings and byte
pieces are read and rebuilt as a tokenizer of the tokenizers library: a Unigram model
from the scores, or a BPE model whose merges are ordered by them.

No piece reaches past a space into the next word, so a text's ids are those of its units:
each unit is a word with the spaces before it, and the first one gets the marker of the
text's start.  Units are encoded in batches of bounded size.  A unit that is new to a worker
process is checked there: against the sentencepiece library, and by decoding its ids.
Should a check fail, the texts with that unit are marked.

The tokenizer is built once, on the driver, and sent to the workers.
"""

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, models, normalizers

from cinelake.llm.unit_encoder import UnitEncoder, encode_spaced, flat
from cinelake.llm.words import take_runs, text_runs

MARK = "▁"
# Piece types and model types as numbered in SentencePiece model files.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
# Text that a worker process encodes at once, whole texts at least.
RUN_BYTES = 1 << 19
# New units that go through both libraries at once: what these return takes a kilobyte for each.
UNITS = 4096


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protobuf message; nested ones and strings are bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield field, message[at : at + size]
            at += size


class PieceModel:
    """One model file: its pieces, and the tokenizer rebuilt from them."""

    def __init__(self, model: bytes):
        self.pieces: list[str] = []
        self.scores: list[float] = []
        self.kinds: list[int] = []
        trainer, normalizer = {}, {}
        for field, value in _fields(model):
            if field == 1:
                piece = dict(_fields(value))
                self.pieces.append(piece[1].decode())
                self.scores.append(struct.unpack("<f", piece.get(2, bytes(4)))[0])
                self.kinds.append(piece.get(3, NORMAL))
            elif field in (2, 3):
                (trainer if field == 2 else normalizer).update(_fields(value))
        if USER_DEFINED in self.kinds or any(MARK in p.lstrip(MARK) for p in self.pieces):
            raise ValueError("models with user-defined pieces or pieces that span words are not supported")
        self.dummy_prefix = bool(normalizer.get(3, 1))
        steps = [normalizers.Precompiled(normalizer[2])] if normalizer.get(2) else []
        if normalizer.get(4, 1):
            steps += [normalizers.Replace(Regex(" +"), " "), normalizers.Strip()]
        unigram = trainer.get(3, UNIGRAM) == UNIGRAM
        tokenizer = Tokenizer(self._unigram() if unigram else self._bpe())
        if steps:
            tokenizer.normalizer = normalizers.Sequence(steps)
        self.definition = tokenizer.to_str()
        self.spelled = [
            bytes([int(p[3:5], 16)]) if k == BYTE else b"" if k == CONTROL else p.replace(MARK, " ").encode()
            for p, k in zip(self.pieces, self.kinds)
        ]

    def _unigram(self) -> models.Unigram:
        vocab = list(zip(self.pieces, self.scores))
        return models.Unigram(vocab, unk_id=self.kinds.index(UNKNOWN), byte_fallback=BYTE in self.kinds)

    def _bpe(self) -> models.BPE:
        ids = {p: i for i, p in enumerate(self.pieces)}
        usable = {p for p, k in zip(self.pieces, self.kinds) if k == NORMAL}
        merges = [
            (-self.scores[ids[p]], ids[p[:i]], ids[p[i:]], p[:i], p[i:])
            for p in usable
            for i in range(1, len(p))
            if p[:i] in usable and p[i:] in usable
        ]
        unknown = self.pieces[self.kinds.index(UNKNOWN)]
        pairs = [x[3:] for x in sorted(merges)]
        return models.BPE(ids, pairs, unk_token=unknown, fuse_unk=True, byte_fallback=BYTE in self.kinds)


class PieceCodec:
    """Encodes and decodes in a worker process."""

    def __init__(self, definition: str, spelled: list[bytes], dummy_prefix: bool, model: bytes):
        # Spark gives every core a task of its own. More threads in each only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        # Texts are normalised before they are cut into units, not after.
        self._normalizer = self._tokenizer.normalizer
        if self._normalizer:
            self._tokenizer.normalizer = normalizers.Sequence([])
        self.reference = SentencePieceProcessor(model_proto=model)
        self._dummy_prefix = dummy_prefix
        self._pieces = spelled
        self._spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self._size = np.array([len(x) for x in spelled], np.int64)
        self._first = np.cumsum(self._size) - self._size
        self._units = UnitEncoder(self._encode_units, b" ")

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = [self._encode_part(units[i : i + UNITS]) for i in range(0, max(len(units), 1), UNITS)]
        return tuple(np.concatenate(x) for x in zip(*parts))

    def _encode_part(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marked = [u.replace(" ", MARK) for u in units]
        found = [e.ids for e in self._tokenizer.encode_batch_fast(marked, add_special_tokens=False)]
        expected = encode_spaced(self.reference, units) if self._dummy_prefix else self.reference.encode(units)
        differs = [a != b for a, b in zip(found, expected)]
        lost = [b"".join([self._pieces[i] for i in ids]) != u.encode() for ids, u in zip(found, units)]
        return flat(found, differs, lost)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(ids of all texts, ids per text, whether both libraries agree, whether the ids decode to the text)."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        given = texts
        if self._normalizer:
            given = pa.array([self._normalizer.normalize_str(t) for t in texts.to_pylist()], pa.string())
        spaced = pc.if_else(pc.equal(given, ""), "", pc.binary_join_element_wise(" ", given, "")) if self._dummy_prefix else given
        ids, counts, marks = self._units(spaced)
        same = pc.equal(texts, given).to_numpy(zero_copy_only=False)
        return ids, counts, ~marks[:, 0], same & ~marks[:, 1]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of every run of ids; bytes that make no character become U+FFFD."""
        size = self._size[ids]
        raw = take_runs(self._spelled, self._first[ids], size).tobytes()
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        texts = (raw[a:b] for a, b in zip(ends, ends[1:]))
        return [(t[1:] if self._dummy_prefix and t[:1] == b" " else t).decode(errors="replace") for t in texts]


_codecs: dict[bytes, PieceCodec] = {}


def _codec(parts: tuple) -> PieceCodec:
    """This worker's codec of a model, made at first use; only the latest model's is kept."""
    model = parts[-1]
    if model not in _codecs:
        _codecs.clear()
        _codecs[model] = PieceCodec(*parts)
    return _codecs[model]


def codec_parts(model_file: str) -> tuple:
    """What a worker process needs to encode with a SentencePiece model; read and built on the driver."""
    with open(model_file, "rb") as f:
        data = f.read()
    model = PieceModel(data)
    return model.definition, model.spelled, model.dummy_prefix, data


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text that an array of ids stands for; no ids, or null, give an empty text."""
    parts = codec_parts(model_file)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        return pa.array(_codec(parts).decode(lists.flatten().to_numpy(zero_copy_only=False), counts), pa.string())

    return decoded(ids)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids, n_tokens, parity and decodes_back of every row of `docs` (doc_id, text).

    No begin or end ids are added, and strings that look like control pieces are plain text.
    A null or empty text has no ids.  parity tells whether the sentencepiece library gives
    the same ids, and decodes_back whether they give the same text again.  A text with
    U+2581 in it doesn't, for that character stands for a space in every model.  Every row
    gives one row, repeated ones too; other columns are not read.
    """
    parts = codec_parts(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, run in text_runs(batch["text"], RUN_BYTES):
                ids, counts, parity, back = _codec(parts).encode(run)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                columns = [
                    batch["doc_id"].slice(low, len(run)),
                    pa.ListArray.from_arrays(offsets, pa.array(ids)),
                    *(pa.array(x) for x in (counts, parity, back)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_tokens", "parity", "decodes_back"])

    doc_id = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {doc_id}, ids array<int>, n_tokens long, parity boolean, decodes_back boolean"
    )
