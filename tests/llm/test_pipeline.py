"""The whole pipeline over a small corpus that the test makes up."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("the", "ing", "and", "her", "was") for b in ("re", "on", "st", "ly", "ea", "ou")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    clean = [(i, text(60), "en", "a", 5) for i in range(30)]
    item = text(25)
    # One word differs and the text is broken into two lines, so no line repeats.
    near = clean[0][1].split()
    near[3] = "different"
    docs = clean + [
        (50, " ".join(near[:30]) + "\n" + " ".join(near[30:]), "en", "b", 5),
        (51, f"{text(20)} {item}", "en", "b", 5),
        (52, clean[1][1], "en", "b", 5),
        (53, "%$ #@ !! ~~ ^^ && ** " * 30, None, "b", 5),
        clean[2],
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert sorted(r.doc_id for r in got.collect()) == list(range(30))
