"""Passages that start earlier elsewhere are removed, against a plain comparison of all windows."""

import random
import re

import pytest

from quarry.llm import bytewords, repeats
from quarry.llm.automaton import SuffixAutomaton
from tests.llm.rows import SCHEMA, odd_documents


def expected(rows, window):
    """Removed words by comparing every window with all earlier ones."""
    first, out = {}, []
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0]))
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    gone = [set() for _ in rows]
    for i in order:
        for s in range(len(words[i]) - window + 1):
            if first.setdefault(tuple(words[i][s:s + window]), (i, s)) != (i, s):
                gone[i] |= set(range(s, s + window))
    for (key, _), all_words, removed in zip(rows, words, gone):
        kept = [w for n, w in enumerate(all_words) if n not in removed]
        out.append((key, len(all_words), len(removed), " ".join(kept)))
    return sorted(out, key=str)


def result(spark, rows, **settings):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return sorted(map(tuple, repeats.remove_repeats(docs, **settings).collect()), key=str)


def made_up_rows(seed):
    """Texts that share passages of many lengths, also with themselves."""
    draw = random.Random(seed)
    passages = [[draw.choice("abcdefgh") + str(draw.randrange(40)) for _ in range(draw.randrange(5, 60))]
                for _ in range(12)]
    rows = []
    for n in range(60):
        words = []
        for _ in range(draw.randrange(6)):
            part = draw.choice(passages)
            a = draw.randrange(len(part))
            words += part[a // 3:] + [draw.choice("xyz")] * draw.choice([0, 0, 1, 30])
        rows.append((n * 3 % 61, draw.choice([" ", "\n", " \t"]).join(words)))
    return rows


@pytest.mark.parametrize("frequent", [0, 3, 5000])
def test_same_as_comparing_all_windows(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    rows = made_up_rows(frequent)
    assert result(spark, rows) == expected(rows, 20)
    assert any(removed for _, _, removed, _ in expected(rows, 20))


def test_shorter_windows(spark):
    rows = made_up_rows(7)
    assert result(spark, rows, window=9) == expected(rows, 9)


def test_odd_texts_and_ids(spark):
    long = " ".join(f"w{i}" for i in range(30))
    rows = [(None, long), (1, None), (2, ""), (3, " \n "), (4, long + " end"), (5, "x " * 50_000),
            (-6, "é漢字 " * 25)]
    assert result(spark, rows) == expected(rows, 20)


def test_repeated_rows_get_the_same_result(spark):
    long = " ".join(f"w{i}" for i in range(30))
    got = result(spark, [(1, long), (2, long), (2, long), (2, "other " + long)])
    assert got == [(1, 30, 0, long), (2, 30, 30, ""), (2, 30, 30, ""), (2, 31, 30, "other")]


def test_empty_table_and_clashing_columns(spark):
    assert repeats.remove_repeats(odd_documents(spark).limit(0)).count() == 0
    docs = spark.createDataFrame([(1, "a", "b", "c", 2)], SCHEMA).selectExpr(
        "doc_id", "text", "lang AS doc", "source AS tie", "n_chars AS starts")
    assert repeats.remove_repeats(docs).collect()[0]["text"] == "a"


def test_automaton_finds_first_ends():
    draw = random.Random(3)
    held = [[draw.randrange(3) for _ in range(40)] for _ in range(5)]
    automaton = SuffixAutomaton(held)
    # One mark after each sequence, as in the automaton's own count of places.
    flat = [t for n, s in enumerate(held) for t in [*s, ("mark", n)]]
    tokens = [draw.randrange(3) for _ in range(300)]
    for length in (1, 4, 7):
        runs = {}
        for end in range(length - 1, len(flat)):
            runs.setdefault(tuple(flat[end - length + 1:end + 1]), end)
        assert automaton.first_ends(tokens, length) == [
            runs.get(tuple(tokens[max(0, i - length + 1):i + 1]), -1) if i >= length - 1 else -1
            for i in range(len(tokens))]


def test_a_few_words_over_and_over(spark):
    rows = [(n, "start%d " % n + "up down " * (30 + n)) for n in range(40)]
    assert result(spark, rows) == expected(rows, 20)


def test_small_parts_and_blocks(monkeypatch):
    monkeypatch.setattr(bytewords, "PART_BYTES", 7)
    places, hashes = repeats.word_hashes("one two\n\tone three é漢字x one ".encode())
    assert places.tolist() == [0, 4, 9, 13, 19, 29]
    assert hashes[0] == hashes[2] == hashes[5] and len(set(hashes.tolist())) == 4
