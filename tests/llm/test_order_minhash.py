import random
from itertools import groupby

import regex
import xxhash
from pyspark.sql import functions as F

from quarry.llm.order_minhash import BINS, PLACE_BITS, likeness, with_fingerprint
from tests.llm.rows import ODD_TEXTS, documents

WORDS = [f"w{i}" for i in range(3000)]


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = with_fingerprint(rows, "text").select("i", "fingerprint").collect()
    return [f for _, f in sorted(found)]


def near(spark, a, b):
    pair = spark.createDataFrame([(a, b)], "a string, b string")
    return pair.select(likeness(F.col("a"), F.col("b"))).first()[0]


def test_equal_texts_have_equal_fingerprints(spark):
    found = prints(spark, ODD_TEXTS * 2)
    assert found[:len(ODD_TEXTS)] == found[len(ODD_TEXTS):]
    assert all(len(f) == 4 * BINS for f in found)
    assert found[0] == found[1] == "-" * 4 * BINS
    assert near(spark, found[0], found[1]) == 1.0


def test_likeness_falls_with_edits_and_with_reordering(spark):
    rng = random.Random(3)
    base = [rng.choice(WORDS) for _ in range(900)]
    few, many = list(base), list(base)
    for i in rng.sample(range(900), 20):
        few[i] = "new"
    for i in rng.sample(range(900), 200):
        many[i] = "new"
    # The same word pairs in almost the same numbers, but in another order.
    pieces = [base[i:i + 30] for i in range(0, 900, 30)]
    rng.shuffle(pieces)
    moved = [w for piece in pieces for w in piece]
    other = [rng.choice(WORDS) for _ in range(900)]
    first, *rest = prints(spark, [" ".join(t) for t in (base, few, many, moved, other)])
    few, many, moved, other = (near(spark, first, f) for f in rest)
    assert few > many > other and few > 0.75 and other < 0.1
    assert moved < few - 0.1


def test_repeats_are_numbered(spark):
    once, twice = prints(spark, ["a b c d", "a b c d a b c d"])
    assert once != twice


def hashed(*parts):
    """Hash of byte strings, each seeding the next."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed


def plain_fingerprint(text):
    """The same signature, bin by bin in plain Python."""
    unspaced = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
    words = regex.findall(r"[^\x20\x09-\x0D]+", regex.sub(unspaced, r" \g<0> ", text or ""))
    long = [hashed(w.encode()).to_bytes(8, "little") for w in words]
    pairs = [hashed(a, b) for a, b in zip(long, long[1:])] or [hashed(w) for w in long]
    low = (1 << PLACE_BITS) - 1
    bins = [[] for _ in range(BINS)]
    for kmer, places in groupby(sorted((k | low, i) for i, k in enumerate(pairs)), key=lambda x: x[0]):
        for nth, (_, place) in enumerate(places):
            rank = hashed(kmer.to_bytes(8, "little"), nth.to_bytes(4, "little")) >> PLACE_BITS
            # Bins follow the order of signed values.
            bins[(rank >> 30) ^ (BINS // 2)].append((rank, place))
    entries = []
    for held in bins:
        chosen = sorted(sorted(held)[:2], key=lambda x: x[1])
        digest = hashed(*(rank.to_bytes(8, "little") for rank, _ in chosen))
        entries.append(f"{digest & 0xFFFF:04x}" if held else "----")
    return "".join(entries)


def test_fingerprints_match_plain_python(spark, sf_dir):
    texts = [*ODD_TEXTS, *(r["text"] for r in documents(spark, sf_dir).select("text").limit(200).collect())]
    assert prints(spark, texts) == [plain_fingerprint(t) for t in texts]


def test_unspaced_texts_are_compared_by_character(spark):
    rng = random.Random(5)
    base = "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(3000))
    other = "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(3000))
    first, edited, different = prints(spark, [base, base[:-100] + other[:100], other])
    assert near(spark, first, edited) > 0.8 and near(spark, first, different) < 0.1
