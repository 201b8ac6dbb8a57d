"""Languages of made-up texts, and what declarations and hosts add to them."""

from pyspark.sql import functions as F

from cinelake.llm import language_id

EN = "the cat and the dog went to the house with the others and then they were there again"
DE = "der hund und die katze gingen zu dem haus und dann waren sie mit den anderen wieder dort"


def _identify(spark, rows, labelled):
    df = spark.createDataFrame(rows, "id long, text string, lang string, host string, language string")
    model = language_id.train(spark.createDataFrame(labelled, "text string, lang string"))
    found = language_id.identify_languages(df, F.col("text"), F.col("lang"), F.col("host"), model)
    return {r.row.id: (r.language, r.rejected) for r in found.collect()}


def test_text_then_declaration_and_host(spark):
    rows = [(i, EN, "en", "a.example.org", "x") for i in range(10)]
    rows += [(10 + i, DE, "de-AT", "b.example.net", "x") for i in range(10)]
    rows += [
        (20, DE, "en", "a.example.org", None),  # a clear text beats what is declared
        (21, None, "de", None, None),
        (22, "", None, "b.example.net", None),
        (23, "%$ #@ !! ~~ ^^ && ** (( )) == ++ " * 20, "en", "a.example.org", None),
        (24, EN * 2000, None, "new.example.com", None),
    ]
    got = _identify(spark, rows, [(EN, "en"), (DE, "de"), (None, "fr"), ("x", None)])
    assert all(got[i] == ("en", False) for i in range(10))
    assert all(got[i] == ("de", False) for i in range(10, 20))
    assert [got[i] for i in range(20, 25)] == [("de", False), ("de", False), ("de", False), (None, True), ("en", False)]


def test_without_labelled_texts_nothing_is_rejected(spark):
    assert _identify(spark, [(1, EN, "en", "a", None)], [(None, "en")]) == {1: (None, False)}


def test_page_markup(spark):
    pages = [(1, "https://a.example.org/x", f'<html lang="en"><script>der die das</script><p>{EN}</p></html>'), (2, None, None)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    labelled = spark.createDataFrame([(EN, "en"), (DE, "de")], "text string, lang string")
    got = {r.page_id: r.language for r in language_id.page_languages(pages, labelled).collect()}
    assert got[1] == "en" and set(got) == {1, 2}


def test_counting_languages_reads_each_text_once(spark, monkeypatch):
    plans = {}
    store = language_id.materialize

    def stored(df, name):
        plans.setdefault(name, df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(language_id, "materialize", stored)
    rows = [(1, EN, "en", "a.example.org", None), (2, None, "de", "b.example.org", None)]
    assert _identify(spark, rows, [(EN, "en"), (DE, "de")])[1] == ("en", False)
    assert plans["language-counts"].count("ArrowEvalPython") == 1
