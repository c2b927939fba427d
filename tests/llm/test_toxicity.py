import os

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import deobfuscate as de
from quarry.llm import jobs, toxicity
from tests.llm.rows import odd_documents


def test_disguised_words_are_restored():
    counts = np.zeros((de.STATES, de.STATES))
    de.count_pairs({"idiot": 50, "stupid": 50, "loser": 50, "hello": 50, "clown": 50}, counts)
    decoder = de.Decoder(de.pair_model(counts))
    for disguised, plain in (("1d10t", "idiot"), ("$tup1d", "stupid"), ("i d i o t", "idiot"),
                             ("l.o.s.e.r", "loser"), ("idiooooot", "idiot"), ("hellllo", "hello"),
                             ("c1own", "clown")):
        assert decoder.text(f"you {disguised} there") == f"you {plain} there"
    for plain in ("nothing to restore here", "in 2024 it was 10 am", "", "schön über"):
        assert decoder.text(plain) == plain


def test_marks_around_disguised_words():
    # Made-up insults for the test.
    counts = np.zeros((de.STATES, de.STATES))
    de.count_pairs({"idiot": 50, "stupid": 50, "you": 90, "hello": 50, "great": 50}, counts)
    decoder = de.Decoder(de.pair_model(counts), ["idiot"], ["stup"])
    for disguised, plain in (("idi07", "idiot"), ("1d107", "idiot"), ("@idiot", "@idiot"), ("!1d10t!", "!idiot!"),
                             ("you!idiot", "you!idiot"), ("you!1d10t", "you!idiot"), ("$tupid", "stupid"),
                             ("great!", "great!")):
        assert decoder.text(disguised) == plain


def test_disguises_of_any_length():
    # Made-up insults for the test.
    counts = np.zeros((de.STATES, de.STATES))
    de.count_pairs({"idiot": 50, "loser": 50, "you": 90, "are": 90, "an": 90}, counts)
    decoder = de.Decoder(de.pair_model(counts), ["idiot", "loser"])
    assert decoder.text("l" + "o" * 5000 + "ser") == "loser"
    assert "idiot" in decoder.text("y o u i d i o t").split()
    assert "idiot" in decoder.text("y o u 1 d 1 0 t").split()
    assert decoder.text("y o u a r e a n i d i o t " * 100).split().count("idiot") == 100


def test_held_out_documents_are_ranked_right(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = (jobs.toxicity_scores(spark, folder).filter("held_out")
            .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect())
    toxic = [r for r in rows if r["toxic"] == 1]
    clean = [r for r in rows if r["toxic"] == 0]
    assert np.mean([r["predicted"] for r in toxic]) > 0.85
    assert np.mean([r["predicted"] for r in clean]) < 0.01


def test_disguised_documents_are_found_nearly_as_often(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = (spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
            .join(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic"), "doc_id"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs.filter(~held_out))
    # Deliberately disguised for the test: vowels and s become look-alikes.
    new = docs.filter(held_out)
    disguised = new.withColumn("text", F.translate("text", "aeiosAEIOS", "@310$@310$"))

    def found(texts):
        scored = toxicity.score(texts, model).join(new.select("doc_id", "toxic"), "doc_id")
        return {r["toxic"]: r["share"] for r in scored.groupBy("toxic").agg(
            F.avg((F.col("score") >= toxicity.SCORE_AT_BAR).cast("int")).alias("share")).collect()}

    plain, hidden = found(new), found(disguised)
    assert hidden[1] > 0.8 * plain[1] and hidden[0] < 0.02


def test_the_bar_parts_toxic_from_clean():
    # (step, clean, toxic): evidence 5.0 and more is toxic but for one text, 3.0 and less clean.
    assert toxicity.best_bar([(0, 90, 1), (30, 5, 0), (50, 0, 4), (70, 1, 3)]) == 4.0
    assert toxicity.best_bar([(0, 90, 1)]) == toxicity.best_bar([]) == toxicity.LEAST_BAR


def test_texts_are_weighed_without_their_own_part(spark):
    # Made-up rows for the test: what only one toxic text says is no evidence for itself.
    texts = [("scum here", 1)] * 4 + [("odd words here", 1)] * 3 + [("nice words here", 0)] * 50
    model = toxicity.fit(spark.createDataFrame(texts, "text string, toxic int"))
    scales = toxicity.Scales(model)
    assert scales.weight("odd") > 0 == scales.weight("odd", 1)
    assert scales.weight("scum") > 0
    without = toxicity.fit(spark.createDataFrame(texts[1:], "text string, toxic int"))
    assert abs(scales.weight("scum here", 1) - toxicity.Scales(without).weight("scum here")) < 1e-9


def test_nothing_is_toxic_without_toxic_labels(spark):
    for rows in ([("fine", 0)] * 5, [("fine", None)], []):
        model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
        scores = toxicity.score(odd_documents(spark), model).collect()
        assert all(0 <= r["score"] < toxicity.SCORE_AT_BAR for r in scores)


def test_odd_texts_get_a_score_and_disguise_does_not_help(spark):
    # Made-up insults for the test.
    texts = ["what a stupid idiot you are"] * 300 + ["what a lovely day we have"] * 600
    labelled = spark.createDataFrame([(t, int("idiot" in t)) for t in texts], "text string, toxic int")
    model = toxicity.fit(labelled)
    rows = toxicity.score(odd_documents(spark), model).collect()
    assert len(rows) == odd_documents(spark).count() and all(0 <= r["score"] <= 0.7 for r in rows)
    hidden = spark.createDataFrame([(1, "an 1d10t"), (2, "an i d i o t"), (3, "a day")],
                                   "doc_id int, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(hidden, model).collect()}
    assert scores[1] >= 0.7 and scores[2] >= 0.7 and scores[3] < 0.7


def test_training_labels_are_bounded_and_single(spark):
    rows = [(i, i % 2) for i in range(4000)] + [(0, 1), (1, None), (None, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    every = {r["doc_id"]: r["toxic"] for r in toxicity.training_labels(labels).collect()}
    assert len(every) == 4000 and every[0] == every[1] == 1
    assert 300 < toxicity.training_labels(labels, most=400).count() < 500
    assert toxicity.training_labels(labels.limit(0)).count() == 0
