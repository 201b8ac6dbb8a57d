"""Text scores against a plain forward recursion and base counts; toxicity on held-out made-up texts."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cinelake.llm.chains import Chains
from cinelake.llm.latent_words import score_texts
from cinelake.llm.toxic_spans import score_toxicity


def test_chains_match_a_plain_recursion():
    rng = np.random.default_rng(1)
    counts = np.array([1, 700, 0, 256, 3])
    emit, step, start = rng.random((counts.sum(), 3)), rng.random((3, 3)), np.array([0.2, 0.5, 0.3])
    chains = Chains(counts)
    got = chains.log_sums(emit[chains.order], step, start)
    for n, end, value in zip(counts, np.cumsum(counts), got):
        state, log = start, 0.0
        for e in emit[end - n : end]:
            state = state @ step * e
            log, state = log + math.log(state.sum()), state / state.sum()
        assert math.isclose(value, log + math.log(state.sum()), abs_tol=1e-8)


def test_base_scores_match_counts(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("the a of Cat dog runs".split(), k=rng.randrange(1, 30))) for _ in range(40)]
    texts += [None, "", "unseen words the", "long " * 4000]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    tokens = [(t or "").lower().split() + [None] for t in texts]
    known = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    total = sum(known.values())
    rows = score_texts(docs, F.col("doc_id") % 4 == 0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = tokens[r.doc_id]
        base = sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in known for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_toxic_texts_are_told_from_clean_ones(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = [f"w{rng.randrange(200)}" for _ in range(20)]
        if i % 4 == 0:
            words[rng.randrange(20)] = rng.choice(["nastyword", "vileword"])  # made up for the test
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, labels, F.col("doc_id") % 5 == 0).collect()}
    held = [r for r in rows if r[0] % 5 == 0]
    assert sum(got[i].predicted == toxic for i, _, toxic in held) >= 0.95 * len(held)
    assert got[900].score == got[901].score == 0
    span = next(got[i] for i, _, toxic in held if toxic and got[i].predicted).spans[0]
    assert span.end > span.start
