"""Benchmark passages against a search for every window of ten words."""

import random
import re

from cinelake.llm.contamination import SPAN, find_contamination


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        item = _words(item)
        for i in range(max(len(item) - SPAN + 1, min(len(item), 1))):
            window = item[i : i + SPAN]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_passages_match_a_search_for_all_windows(spark):
    rng = random.Random(3)
    draw = lambda n: " ".join(rng.choices(["a", "b", "Cé", "d1"], k=n))
    items = [(1, draw(14)), (2, draw(30)), (3, "Short one"), (4, None), (5, "?!"), (6, "a " * 12), (7, draw(SPAN))]
    texts = [None, "", "!", "short, ONE", "a " * 40]
    for _ in range(60):
        item = rng.choice([i for i in items if i[1]])[1].split()
        low = rng.randrange(len(item))
        texts.append(" ".join([draw(rng.randrange(12)), *item[low : low + rng.randrange(6, 20)], draw(rng.randrange(12))]))
    docs = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(docs + docs[-1:], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_contamination(df, benchmark).collect()
    assert len(rows) == len(docs) + 1
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == {i: _expected(t, items) for i, t, _ in docs}
    assert find_contamination(df, benchmark.where("false")).where("n_hit > 0").count() == 0
