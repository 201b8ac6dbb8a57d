"""Groups and links of two tokenizers' tokens against a plain walk over both."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cinelake.llm import token_alignment as alignment

# Made-up texts with odd characters and strings that look like special tokens.
TEXTS = [
    None,
    "",
    " ",
    "Hello world, it's 2024!",
    "Hello worlds",
    "x<|endoftext|> y <s> </s> <unk> <0x41>",
    "a mark ▁ that stands for a space",
    "naïve café 😀 漢字かな  non-breaking\n\n  lines \r\n",
    "antidisestablishmentarianism " * 400,
    "q" * 2000,
]


def _tokens(text, first, second, spell_a, spell_b):
    """(ids and bytes of both tokenizers), or nothing if they don't spell out the text."""
    if not text:
        return [], []
    sides = []
    for ids, spelling in ((first.encode(" " + text, add_special_tokens=False).ids, spell_a), (second.encode(text), spell_b)):
        sides.append([(i, len(spelling.spell(np.array([i])))) for i in ids])
        if spelling.spell(np.array(ids)).tobytes() != (" " + text).encode():
            return [], []
    return sides


def _walk(a, b):
    """(groups, links) by the ends of the tokens."""
    spans = [[(i, end, n) for (i, n), end in zip(side, accumulate(n for _, n in side))] for side in (a, b)]
    ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = [
        "|".join(",".join(str(i) for i, e, _ in side if low < e <= high) for side in spans)
        for low, high in zip([0, *ends], ends)
    ]
    links = [(i, j) for i, e, n in spans[0] for j, f, m in spans[1] if e - n < f and f - m < e]
    return groups, links


def test_report_equals_a_plain_walk(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(alignment, "COMMON", 50)  # so that rare pairs look up their counts
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    with open(files[0], encoding="utf-8") as f, open(files[1], "rb") as g:
        spellings = alignment.byte_level_spelling(f.read()), alignment.piece_spelling(g.read())
    texts = [*enumerate(TEXTS), (3, TEXTS[3])]  # a repeated row
    docs = spark.createDataFrame([(i, t, "a", 5) for i, t in texts], "doc_id long, text string, a string, row int")

    sides = [_tokens(t, first, second, *spellings) for _, t in texts]
    walked = [_walk(*s) for s in sides]
    counts = Counter(link for _, links in walked for link in links)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    expected = sorted(
        (
            i, len(a), len(b), len(groups), len(links),
            sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
            sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for (i, _), (a, b), (groups, links) in zip(texts, sides, walked)
    )
    got = alignment.alignment_report(docs, *files)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == expected
    assert sum(e[1] > 0 for e in expected) == 8
    assert alignment.alignment_report(docs.where("false"), *files).count() == 0


def test_pointers_reach_the_last_token_of_their_group():
    # a: |--|---|--|    b: |---|--|-|-|  over ten bytes
    found = alignment.terminals(np.array([2, 5, 8, 10]), np.array([3, 5, 6, 10]))
    assert found.tolist() == [5, 5, 7, 7, 5, 5, 7, 7]
    assert alignment.terminals(np.zeros(0, int), np.zeros(0, int)).tolist() == []
