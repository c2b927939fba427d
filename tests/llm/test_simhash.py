import re

import numpy as np
import xxhash

from quarry.llm import simhash
from tests.llm.rows import documents, odd_documents


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest reachable id of every (id, fingerprint), comparing all with all."""
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    group = {i: i for i in ids}
    changed = True
    near = [[ids[j] for j in np.flatnonzero(np.bitwise_count(values ^ v) <= max_bits)] for v in values]
    while changed:
        changed = False
        for i, others in zip(ids, near):
            low = min(group[j] for j in others)
            if low < group[i]:
                group[i], changed = low, True
    return group


def check(docs):
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    groups = plain_groups(prints, 4)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(prints)
    for row in found:
        assert row["fp"] & (2**64 - 1) == prints[row["doc_id"]]
        assert row["component_id"] == groups[row["doc_id"]]


def test_matches_comparison_of_all_pairs(spark, sf_dir):
    check(documents(spark, sf_dir))
    check(odd_documents(spark))


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    """Chains of fingerprints two bits apart, in buckets cut into small chunks."""
    monkeypatch.setattr(simhash, "CHUNK", 8)
    rng = np.random.default_rng(1)
    value, rows = 0, []
    for i in range(600):
        if i % 200 == 0:
            value = int(rng.integers(0, 2**62))
        value ^= 1 << int(rng.integers(0, 20)) | 1 << int(rng.integers(0, 20))
        rows.append((i, value))
    members = spark.createDataFrame(rows, "id bigint, fp bigint").dropDuplicates(["fp"])
    group = plain_groups({r["id"]: r["fp"] for r in members.collect()}, 4)
    links = simhash.find_links(members, 4).collect()
    merged = {i: i for i in group}
    for _ in range(len(merged)):
        before = dict(merged)
        for a, b in links:
            merged[a] = merged[b] = min(merged[a], merged[b])
        if before == merged:
            break
    assert merged == group


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash.keep_one(docs.unionByName(docs.limit(3)))
    groups = simhash.near_duplicates(docs).select("component_id").distinct().count()
    assert kept.count() == groups and kept.columns == docs.columns
    assert simhash.keep_one(docs.limit(0)).count() == 0
