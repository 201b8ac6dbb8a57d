"""Groups by shared shingles against a comparison of all pairs."""

import random

from cinelake.llm.shingle_join import shingle_groups


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def _expected(texts):
    """(shingles, least linked document) of every text, from a comparison of all pairs."""
    sets = [_shingles(t) for t in texts]
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    least = list(range(len(texts)))
    while any(least[i] != least[j] for i, j in links):
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    return {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 90))) for _ in range(12)]
    for _ in range(60):
        words = rng.choice(texts).split()
        words[rng.randrange(len(words))] = f"n{rng.randrange(9)}"
        texts.append(" ".join(words))
    texts += [None, "", " \n", "Two words", "two WORDS", texts[0].upper()]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_groups(docs).collect()}
    assert got == _expected(texts)


def test_texts_made_of_common_passages_link_only_if_they_are_alike(spark):
    rng = random.Random(8)
    words = lambda n, kind: [f"{kind}{rng.randrange(10**6)}" for _ in range(n)]
    one, two = words(80, "p"), words(60, "q")
    # Unlike texts that share a passage, which fills from a third to nearly all of each.
    texts = [one + words(rng.choice([2, 8, 12, 20, 160]), "x") for _ in range(130)]
    texts += [words(rng.choice([3, 9, 15]), "y") + two for _ in range(90)]
    texts += [one + two, two + one, one, two, one[:70], one[:70] + words(9, "z")] * 2
    for _ in range(80):  # copies with a few changed words, some too many to link with the passage
        copy = list(one)
        for at in rng.sample(range(80), rng.randrange(1, 5)):
            copy[at] = f"c{rng.randrange(40)}"
        texts.append(copy)
    texts = [" ".join(t) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_groups(docs).collect()} == _expected(texts)


def test_an_empty_table_has_no_groups(spark):
    assert shingle_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_rows_and_very_long_texts(spark):
    long = " ".join(f"w{i}" for i in range(300_000))
    rows = [(3, long), (3, long), (5, long + " end"), (9, "one short text of six words"), (None, long)]
    got = shingle_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got) == [
        (0, 299_996, 3), (3, 299_996, 3), (3, 299_996, 3), (5, 299_997, 3), (9, 2, 9)
    ]
