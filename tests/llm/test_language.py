from quarry.llm import language
from tests.llm.rows import documents


def test_weak_text_follows_its_host_and_markup(spark, sf_dir):
    model = language.fit(documents(spark, sf_dir))
    texts = {r["lang"]: r["text"] for r in documents(spark, sf_dir).filter("length(text) > 2000")
             .dropDuplicates(["lang"]).collect()}
    pages, want = [], {}
    for i in range(40):
        lang = ("de", "fr")[i % 2]
        pages.append((i, f"https://{lang}.host.example/{i}", f"<html lang='{lang}'><p>{texts[lang]}</p></html>"))
        want[i] = lang
    pages += [(100, "https://fr.host.example/", "<html><p>42</p></html>"), (101, None, None),
              (102, "not a url", ""), (103, "http://de.host.example/", f"<html lang=de>{texts['es']}</html>")]
    want |= {100: "fr", 103: "es"}
    rows = {r["page_id"]: r for r in language.identify(
        spark.createDataFrame(pages, "page_id int, url string, html string"), model).collect()}
    assert len(rows) == len(pages)
    assert {i: rows[i]["language"] for i in want} == want
    assert all(r["language"] in model[0] and 0 < r["confidence"] <= 1 for r in rows.values())


def test_accuracy_on_held_out_documents(spark, sf_dir):
    docs = documents(spark, sf_dir)
    model = language.fit(docs.filter("doc_id % 2 = 0"))
    pages = docs.filter("doc_id % 2 = 1").selectExpr("doc_id as page_id", "null as url", "text as html", "lang")
    found = language.identify(pages, model).join(pages, "page_id")
    assert found.filter("language = lang").count() > 0.98 * found.count()


def test_every_page_gives_one_row(spark, sf_dir):
    model = language.fit(documents(spark, sf_dir))
    pages = spark.createDataFrame([(None, "http://a.de/", "<p>x"), (1, None, None), (1, "http://a.de/", "und"),
                                   (1, "http://a.de/", "und")], "page_id int, url string, html string")
    rows = language.identify(pages, model).collect()
    assert sorted(str(r["page_id"]) for r in rows) == ["1", "1", "1", "None"]
    assert all(r["language"] and 0 < r["confidence"] <= 1 for r in rows)
    assert language.identify(pages.limit(0), model).count() == 0


def test_a_page_is_not_its_own_neighbour(spark, sf_dir):
    model = language.fit(documents(spark, sf_dir))
    alone, apart = [language.identify(spark.createDataFrame(
        [(1, url, "der und 42"), (2, "http://b.example/", "the")], "page_id int, url string, html string"),
        model).filter("page_id = 1").first() for url in ("http://a.example/", "http://c.example/")]
    assert alone["confidence"] == apart["confidence"]


def test_nothing_to_learn_from(spark, sf_dir):
    model = language.fit(documents(spark, sf_dir).limit(0))
    pages = spark.createDataFrame([(1, "http://a.de/", "<p>x")], "page_id int, url string, html string")
    row = language.identify(pages, model).first()
    assert (row["host"], row["language"], row["confidence"]) == ("a.de", None, None)
