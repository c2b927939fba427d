"""Importance resampling against plain Python."""

import hashlib
import math
import re
from zlib import crc32

from quarry.llm import bytewords, resampling
from tests.llm.rows import ODD_TEXTS, SCHEMA, odd_documents


def buckets(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10000 for r in runs]


def expected(docs, target, percent, least):
    s, t = [0] * 10000, [0] * 10000
    for counts, texts in ((s, [text for _, text in docs]), (t, target)):
        for text in texts:
            for b in buckets(text)[1]:
                counts[b] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10000) / ((s[b] + 1) * (sum(t) + 10000))))
            for b in range(10000)]
    rows, fit = {}, []
    for key, text in docs:
        n, found = buckets(text)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = [len(found), weight, score, None]
        if n >= least:
            fit.append((-score, key))
    for rank, (_, key) in enumerate(sorted(fit)[:percent * len(fit) // 100], 1):
        rows[key][3] = rank
    return {(k, *v) for k, v in rows.items()}


def test_same_as_plain_python(spark, sf_dir, monkeypatch):
    # Small parts, so that runs of words cross their borders.
    monkeypatch.setattr(bytewords, "PART_BYTES", 50)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").filter("doc_id < 300")
    target = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    got = resampling.resample(spark.createDataFrame(rows, "doc_id bigint, text string"), target, percent=30)
    assert set(map(tuple, got.collect())) == expected(rows, [r["text"] for r in target.collect()], 30, 20)


def test_features_of_a_text_cut_anywhere(monkeypatch):
    text = "One two, three-4 five é漢 six SEVEN "
    for size in range(1, 40):
        monkeypatch.setattr(bytewords, "PART_BYTES", size)
        parts = list(resampling.features(text.encode()))
        assert sum(n for n, _ in parts) == buckets(text)[0]
        assert sorted(b for _, found in parts for b in found.tolist()) == sorted(buckets(text)[1])


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    nothing = docs.limit(0)
    assert resampling.resample(nothing, docs).count() == 0
    got = resampling.resample(docs, nothing, percent=100).collect()
    assert len(got) == docs.count()
    assert {r["weight"] for r in got if not r["n_features"]} == {0}
    long = "word " * 30
    rows = spark.createDataFrame([(None, long, "a", "b", 1), (5, long, "a", "b", 1), (5, long, "a", "b", 1)], SCHEMA)
    got = resampling.resample(rows.selectExpr("doc_id", "text", "n_chars AS score", "lang AS rank"), docs, 100)
    assert sorted(r["rank"] for r in got.collect()) == [1, 2, 3]
