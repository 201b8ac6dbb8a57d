"""Token files read back equal the tokenizers library's ids of whole texts."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm.token_files import TokenFiles, read_token_files, write_token_files

# Made-up texts with odd characters, spaces and strings that look like special tokens.
TEXTS = [
    None,
    "",
    " ",
    "Hello world, it's 2024!  Two  spaces \n\n\tand lines \r\n",
    "x<|endoftext|> y <|endoftext|>z|>.",
    "naïve café… 😀 漢字かな  non-breaking  em  \u0085 next. It's!! don't'",
    "a" * 3000 + "." * 50,
    "word, word. " * 5000,
]


def test_round_trip(spark, tokenizer_file, scratch):
    file = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    rows = [(3 * i, t, 0) for i, t in enumerate(TEXTS * 3)] + [(None, "no id", 0), (6, "same id", 0), (6, "same id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(5)
    folder = f"file:{scratch}/tokens"
    write_token_files(docs, file, folder)

    got = [(r.doc_id, r.start, bytes(r.ids)) for r in read_token_files(spark, folder).sort("start").collect()]
    assert [r[0] for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    ids = lambda t: [*library.encode(t or "", add_special_tokens=False).ids, 0]
    expected = sorted((-1 if i is None else i, ids(t)) for i, t, _ in rows)
    as_ids = lambda b: memoryview(b).cast("I").tolist()
    assert sorted((-1 if i is None else i, as_ids(b)) for i, _, b in got) == expected
    starts = [0]
    for _, _, b in got:
        starts.append(starts[-1] + len(b) // 4)
    assert [r[1] for r in got] == starts[:-1]

    files = TokenFiles(folder)
    assert len(files) == len(rows) and files.id_bytes == 2
    assert [files[i].tolist() for i in range(len(files))] == [as_ids(b) for _, _, b in got]
    with pytest.raises(IndexError):
        files[len(files)]
    with pytest.raises(FileExistsError):
        write_token_files(docs, file, folder)


def test_empty_table(spark, tokenizer_file, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), f"{scratch}/none")
    assert len(TokenFiles(f"{scratch}/none")) == 0
    assert read_token_files(spark, f"{scratch}/none").select(F.sum("start")).first()[0] is None
