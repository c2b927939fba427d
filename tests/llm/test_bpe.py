import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import bpe, jobs, lengths, lexicon
from tests.llm.rows import documents, odd_documents


def test_ids_and_text_match_the_tokenizer(spark, sf_dir):
    definition = jobs.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for docs in (odd_documents(spark), documents(spark, sf_dir)):
        encoded = bpe.decode(bpe.encode(docs, definition, with_decoded=True), definition, name="again")
        rows = encoded.join(docs.select("doc_id", "text"), "doc_id").collect()
        assert len(rows) == docs.count()
        for row in rows:
            want = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
            assert np.frombuffer(row["ids"], "<u4").tolist() == want
            assert row["decoded"] == row["again"] == tokenizer.decode(want, skip_special_tokens=False)


@given(st.dictionaries(st.binary(min_size=1, max_size=6), st.lists(st.integers(0, 9), max_size=3)),
       st.lists(st.binary(max_size=6)))
def test_lexicon_finds_exactly_its_words(entries, others):
    compiled = lexicon.Lexicon(lexicon.build(entries))
    words = [*entries, *others]
    for word, place in zip(words, compiled.find(words).tolist()):
        if word in entries:
            assert compiled.ids_at(place).tolist() == entries[word]
        else:
            assert place == -1


def test_shared_endings_share_states():
    words = {f"{a}{b}ing".encode(): [1] for a in "abcdef" for b in "ghijkl"}
    assert lexicon.build(words)[1] < 8


def test_histogram_answers_every_limit(spark):
    sizes = [0, 1, 1, 5, 1023, 1024, 1025, 5000, 5000, None]
    rows = lengths.length_histogram(
        spark.createDataFrame([(s,) for s in sizes], "n_tokens bigint")).collect()
    plain = [s or 0 for s in sizes]
    assert sorted(r["length"] for r in rows) == sorted(set(plain))
    for r in rows:
        n = r["length"]
        assert r["documents"] == plain.count(n)
        assert r["documents_longer"] == sum(s > n for s in plain)
        assert r["tokens_longer"] == sum(s for s in plain if s > n)
        assert r["truncated_total"] == sum(min(s, n) for s in plain)
        assert abs(r["quantile"] - sum(s <= n for s in plain) / len(plain)) < 1e-12


def test_very_long_runs_of_one_character(spark):
    definition = jobs.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    long = 2_000_000
    texts = [" " * long, "\n" * long, "a" + " " * long + "b", "a\n" + "\n" * long + "b <|endoftext|>",
             " \t" * long + "<|endoftext|>" + " " * long + "\x1cx", "x y " * 9 + "\u00a0" * long + "y", "a" * long]
    encoder = bpe.Encoder(definition, lexicon.Lexicon(lexicon.build({})))
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.array_equal(np.frombuffer(ids, "<u4"), tokenizer.encode(text, add_special_tokens=False).ids)
    docs = spark.createDataFrame([(1, texts[2])], "doc_id int, text string")
    assert bpe.token_counts(docs, definition).first()["n_tokens"] > 1


def test_rare_words_stay_out_of_the_lexicon(spark, monkeypatch):
    monkeypatch.setattr(bpe, "RAREST_WORD", 10)
    docs = spark.createDataFrame([("a " + "often " * 50 + "some " * 8 + "rare end",)], "text string")
    assert bpe.frequent_words(docs) == ["often", "some"]


def test_empty_table(spark):
    docs = odd_documents(spark).limit(0)
    assert bpe.encode(docs, jobs.tokenizer_definition()).count() == 0
