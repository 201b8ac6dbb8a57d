"""Token counts and SentencePiece ids against the libraries' own results on whole texts."""

from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cinelake.llm import sentence_pieces, token_counts

# Made-up texts with odd characters, spaces and strings that look like special tokens.
TEXTS = [
    None,
    "",
    " \n\t ",
    "Hello world, it's 2024!",
    "  two  spaces and\ttabs\nand lines \r\n",
    "<|startoftext|> text <|endoftext|> <s> </s> <unk>",
    "naïve café 😀 漢字かな   non-breaking   ﬁ ligature İ",
    "a" * 3000,
    "word " * 5000,
]


def test_token_counts_and_prefixes(spark, tokenizer_file):
    file = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    whole = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens long")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, file).collect()}
    assert got == {i: (len((t or "").encode()), whole(t), whole(t) > 2048) for i, t in enumerate(TEXTS)}
    assert token_counts.count_tokens(docs.where("false"), file).count() == 0

    table = docs.select("text", token_counts.token_prefixes(F.col("text"), file).alias("p"))
    cut = token_counts.cut_for_budget(F.col("p"), F.lit(5))
    for r in table.select("text", cut.alias("cut"), token_counts.tokens_up_to(F.col("p"), cut).alias("n")).collect():
        assert r.n == whole((r.text or "").encode()[: r.cut].decode()) <= 5


def test_sentence_pieces_round_trip(spark, tokenizer_file):
    file = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in sentence_pieces.encode_documents(docs, file).collect()}
    assert {i: r.ids for i, r in got.items()} == {i: library.encode(t or "") for i, t in enumerate(TEXTS)}
    assert all(r.decodes_back and r.parity for r in got.values())


def test_other_ids_of_the_sentencepiece_library_only_mark_the_text(tokenizer_file):
    codec = sentence_pieces.PieceCodec(*sentence_pieces.codec_parts(tokenizer_file("piece_bpe_32k.model")))
    expected = codec.reference.encode("Hello world")
    codec.reference = SimpleNamespace(encode=lambda units, **_: [[0] for _ in units])
    ids, _, parity, back = codec.encode(pa.array(["Hello world"]))
    assert (ids.tolist(), parity.tolist(), back.tolist()) == (expected, [False], [True])


def test_odd_tables_encode_to_as_many_rows(spark, tokenizer_file):
    file = tokenizer_file("piece_bpe_32k.model")
    rows = [(1, "same"), (1, "same"), (None, "a mark \u2581 for a space")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sentence_pieces.encode_documents(docs, file)
    assert sorted((r.doc_id or 0, r.decodes_back) for r in got.collect()) == [(0, False), (1, True), (1, True)]
    texts = [r.t for r in got.select(sentence_pieces.decode_pieces(F.col("ids"), file).alias("t")).collect()]
    assert sorted(texts) == ["a mark   for a space", "same", "same"]
    assert sentence_pieces.encode_documents(docs.where("false"), file).count() == 0


def test_libraries_get_a_bounded_number_of_new_words_at_once(tokenizer_file):
    codec = sentence_pieces.PieceCodec(*sentence_pieces.codec_parts(tokenizer_file("piece_bpe_32k.model")))
    library, sizes = codec.reference, []

    class Counted:
        def encode(self, texts, **options):
            sizes.append(len(texts) if isinstance(texts, list) else 1)
            return library.encode(texts, **options)

    codec.reference = Counted()
    text = " ".join(f"word{n}" for n in range(2 * sentence_pieces.UNITS + 5))
    ids, counts, parity, back = codec.encode(pa.array([text]))
    assert ids.tolist() == library.encode(text) and counts.tolist() == [len(ids)]
    assert parity.all() and back.all()
    assert max(sizes) == sentence_pieces.UNITS
