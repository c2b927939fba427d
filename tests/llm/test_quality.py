import math
import os
import re

from pyspark.sql import functions as F

from quarry.llm import jobs, quality
from tests.llm.rows import documents, odd_documents


def counts(text):
    """The measures of one text, computed the plain way."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_python(spark, sf_dir):
    for docs in (odd_documents(spark), documents(spark, sf_dir)):
        rows = quality.with_counts(docs).select(
            "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
        assert rows
        for text, *found in rows:
            assert tuple(found) == counts(text), text


def test_binomial_bound_is_exact(spark):
    cases = [(0, 10, 0.1), (3, 50, 0.1), (12, 400, 0.05), (0, 100_000, 0.01)]
    for k, n, p in cases:
        got = spark.range(1).select(quality.log_binomial_cdf(
            F.lit(k).cast("bigint"), F.lit(n).cast("bigint"), p)).first()[0]
        want = max(math.log(math.comb(n, i)) + i * math.log(p) + (n - i) * math.log1p(-p)
                   for i in range(k + 1))
        want += math.log(sum(math.exp(math.log(math.comb(n, i)) + i * math.log(p)
                                      + (n - i) * math.log1p(-p) - want) for i in range(k + 1)))
        assert math.isclose(got, want, rel_tol=1e-9)


def test_cutoffs_limit_false_rejections(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    judged = jobs.quality_verdicts(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("not base_failed")
    good, rejected, junk, caught = judged.select(
        F.count_if(F.expr("quality = 1")), F.count_if(F.expr("quality = 1 and not kept")),
        F.count_if(F.expr("quality = 0 and cutoff is not null")),
        F.count_if(F.expr("quality = 0 and not kept"))).first()
    assert rejected <= quality.LIMIT * good
    assert caught >= 0.9 * junk > 0


def test_empty_table_and_labels(spark, sf_dir):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    docs = documents(spark, sf_dir)
    assert quality.judge(docs.limit(0), labels).count() == 0
    assert quality.judge(docs, labels).filter("kept = base_failed").count() == 0
    assert quality.keep_good(docs, labels).columns == docs.columns
