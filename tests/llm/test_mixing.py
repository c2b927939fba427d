from pyspark.sql import functions as F

from quarry.llm import mixing
from quarry.llm.jobs import MIX, MIX_KEEP
from tests.llm.rows import documents, odd_documents


def test_expected_token_shares_meet_every_target(spark, sf_dir):
    docs = documents(spark, sf_dir)
    powers = {"source": 0.5, "lang": 0.5, "topic": 0.8}
    rows = mixing.with_sampling(docs, powers).drop("text").cache()
    assert rows.count() == docs.count()
    top = rows.agg(F.max("_probability")).first()[0]
    assert abs(top - 1) < 1e-9
    for margin, power in powers.items():
        shares = rows.groupBy(f"_{margin}").agg(
            F.sum("_tokens").alias("have"), F.sum(F.col("_tokens") * F.col("_probability")).alias("got")
        ).filter("have > 0").collect()
        lifted, got = sum(r["have"] ** power for r in shares), sum(r["got"] for r in shares)
        for r in shares:
            assert abs(r["got"] / got - r["have"] ** power / lifted) < 0.005
    rows.unpersist()


def test_rare_categories_barely_change_the_kept_share(spark, sf_dir):
    docs = mixing.with_categories(documents(spark, sf_dir)).drop("text").checkpoint()

    def kept(rows):
        return mixing.sampled(rows, MIX, keep=MIX_KEEP).agg(F.avg(F.col("_sampled").cast("int"))).first()[0]

    # Made-up stray documents: one of a new language, then 50 languages of one document each.
    one = docs.limit(1).withColumn("_lang", F.lit("xx")).withColumn("_tokens", F.lit(20).cast("bigint"))
    many = (spark.range(50).select(F.concat(F.lit("x"), "id").alias("_lang"))
            .crossJoin(one.drop("_lang")))
    before = kept(docs)
    assert before > 0.4
    assert abs(kept(docs.unionByName(one)) - before) < 0.02
    assert kept(docs.unionByName(many)) > 0.9 * before


def test_sampling_is_repeatable_and_handles_odd_rows(spark):
    docs = odd_documents(spark)
    runs = [sorted((r["doc_id"], r["_sampled"]) for r in mixing.with_sampling(
        docs, {"source": 1.0, "lang": 1.0, "topic": 1.0}).collect()) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == docs.count()
    assert mixing.with_sampling(docs.limit(0), {"source": 1.0}).count() == 0


def test_topic_with_most_words_wins(spark):
    texts = [("Licensed under the MIT License", "legal"), ("email password license", "accounts"),
             ("nothing", "general"), ("passwords", "general"), ("license email", "legal")]
    rows = spark.createDataFrame(texts, "t string, want string")
    assert rows.filter(mixing.topic_of(F.col("t")) != F.col("want")).count() == 0
