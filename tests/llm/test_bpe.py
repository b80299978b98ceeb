import os

import numpy as np
import pytest
import tiktoken

from shopflow.llm import bpe, queries

# Made-up texts with odd white space, repeats, contractions and several scripts.
TEXTS = ["It's  the\n\nthing, isn't it?", "aaaaaaa" * 40, "=" * 301, " \x1c\x85\xa0 x\t\n", "naïve 的 ☃𝒳 ٣٤",
         "", None, "the the the", "12345 6 \r\n 7", "word " * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.vocabulary()


def test_ids_equal_the_reference_encoder_and_decode_back(spark, vocabulary):
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                            mergeable_ranks={t: i for i, t in enumerate(vocabulary.tokens)})
    df = spark.createDataFrame([(i, t, "kept", b"old") for i, t in enumerate(TEXTS)],
                               "doc_id bigint, text string, k0 string, token_ids binary")
    coded = bpe.decode(bpe.encode(df, vocabulary), vocabulary).withColumn("n", bpe.n_tokens())
    rows = {r.doc_id: r for r in coded.collect()}
    for i, text in enumerate(TEXTS):
        expected = own.encode_ordinary(text or "")
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == expected
        assert rows[i].n == len(expected)
        assert bytes(rows[i].decoded) == (text or "").encode()
        assert rows[i].k0 == "kept" and rows[i].text == text


def test_block_size_does_not_change_the_ids(vocabulary, monkeypatch):
    whole = list(bpe.encode_texts(iter(TEXTS), vocabulary))
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 10)
    monkeypatch.setattr(bpe, "KEPT_WORDS", 3)
    assert list(bpe.encode_texts(iter(TEXTS), vocabulary)) == whole


def test_merges_that_open_earlier_merges():
    # "ab" has a higher rank than "abc", so "abc" becomes possible only after a later merge.
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 258, b"abc": 256, b"ab": 257}
    vocabulary = bpe.Vocabulary(ranks)
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("abcabc", "ababcab", "abab", "bcabc"):
        (ids,) = bpe.encode_texts(iter([text]), vocabulary)
        assert np.frombuffer(ids, "<u4").tolist() == own.encode_ordinary(text)


def test_words_of_every_length(vocabulary):
    # Made-up words, some short and some too long to be merged side by side.
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(list("etanoisr=ñд的"), n)) for n in range(1, 3 * bpe.SHORT_WORD) for _ in range(5)]
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                            mergeable_ranks={t: i for i, t in enumerate(vocabulary.tokens)})
    for text, ids in zip(texts, bpe.encode_texts(iter(texts), vocabulary), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == own.encode_ordinary(text)


def test_long_words_open_earlier_merges():
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 258, b"abc": 256, b"ab": 257}
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("abcabc" * 9, "ababcab" * 9, "bcabc" * 9):
        (ids,) = bpe.encode_texts(iter([text]), bpe.Vocabulary(ranks))
        assert np.frombuffer(ids, "<u4").tolist() == own.encode_ordinary(text)


def test_steps_follow_the_length_of_words_not_the_number_of_merges(vocabulary, monkeypatch):
    rng = np.random.default_rng(0)
    text = " ".join("".join(rng.choice(list("etaonisrhldc"), 8)) for _ in range(5000))  # made-up words
    looked_up = []
    ranks_of = bpe.Vocabulary.ranks_of
    monkeypatch.setattr(bpe.Vocabulary, "ranks_of", lambda *args: looked_up.append(1) or ranks_of(*args))
    list(bpe.encode_texts(iter([text]), vocabulary))
    assert len(looked_up) < 30


def test_empty_table(spark, vocabulary):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert bpe.encode(df, vocabulary).count() == 0


def test_every_document_decodes_to_its_text(spark, root):
    rows = queries.token_digests(spark, root)
    texts = spark.read.parquet(os.path.join(root, "documents.parquet"))
    wrong = rows.join(texts, "doc_id").where("decoded_sha256 <> sha2(cast(coalesce(text, '') as binary), 256)")
    assert rows.count() == texts.count() and wrong.count() == 0
