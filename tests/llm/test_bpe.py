"""Test BPE encoding and decoding against the `tokenizers` reference implementation."""

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import from_json, to_json
from tokenizers import Tokenizer

from clickledger.llm import bpe
from clickledger.llm.queries import VOCABULARY_FILE, token_round_trip, with_digests
from clickledger.llm.texts import Texts
from clickledger.llm.vocabulary import Vocabulary, split_words
from clickledger.session import setting
from tests.llm.support import make_corpus_df, make_documents
from tests.support import assert_same_rows, physical_plan

EDGE_CASE_FRAGMENTS = [
    *"' ' s t re ve m ll d S a é 漢 1 ² ! _ ́ 😀".split(),
    "<|endoftext|>",
    "<|endof",
]
WHITESPACE_CHARS = list("   \n\t\r\x1c\x85  　​")
TEXTS = st.text() | st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS + WHITESPACE_CHARS), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=600, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_pretokenization_and_merges_match_reference(library, vocabulary, texts):
    words, offsets = split_words(Texts.of(pa.array(texts)), tuple(vocabulary.specials))
    for text, start, end in zip(texts, offsets, offsets[1:], strict=False):
        encoded = map(vocabulary.encode_word, words[start:end].to_pylist())
        assert [token_id for ids in encoded for token_id in ids] == reference_token_ids(
            library, text
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(TEXTS.map(str.encode) | st.binary() | st.integers(0, 99).map(b"a".__mul__))
)
def test_batch_encoding_matches_per_word_encoding(vocabulary, words):
    packed = vocabulary.encode_words(Texts.of(pa.array(words, pa.binary()))).to_pylist()
    batch_encoded = [np.frombuffer(ids, vocabulary.id_type).tolist() for ids in packed]
    assert batch_encoded == list(map(vocabulary.encode_word, words))


def test_only_long_words_and_special_tokens_use_per_word_fallback(
    vocabulary, monkeypatch
):
    words = [b" the", b" unbelievably", b"ab" * 500, b"<|endoftext|>"]
    fallback_words = []
    monkeypatch.setattr(
        Vocabulary, "encode_word", lambda _, word: fallback_words.append(word) or [0]
    )
    vocabulary.encode_words(Texts.of(pa.array(words)))
    assert fallback_words == words[2:]


def test_common_word_lookup_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(bpe, "_hashes", lambda words: np.diff(Texts.of(words).bounds))
    common_words = bpe._sort_by_hash(
        pa.table({"word": [b"to", b"not", b"be"], "ids": [b"1", b"2", b"3"]})
    )
    ids, indices = bpe._lookup_common_words(
        pa.array([b"be", b"or", b"not", b"to", b"be", b"that"]), common_words
    )
    assert ids.take(indices).to_pylist() == [b"3", None, b"2", b"1", b"3", None]


@pytest.mark.parametrize("common_bytes", [0, 30_000])
def test_edge_cases_round_trip_with_few_or_no_broadcast_words(
    spark, library, vocabulary, awkward_rows, common_bytes
):
    encoded_df = bpe.encode(
        make_corpus_df(spark, awkward_rows), vocabulary, common_bytes
    )
    decoded_df = bpe.decode(encoded_df.withColumn("piece", to_json("ids")), vocabulary)
    decoded_df = decoded_df.withColumn("piece", from_json("piece", "array<int>"))
    expected = [
        (r["doc_id"], reference_token_ids(library, r["text"]), r["text"] or "")
        for r in awkward_rows
    ]
    assert_same_rows(decoded_df.collect(), expected)


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary):
    words_df = bpe.word_table(
        make_corpus_df(spark, make_documents(["to be to be", "to be's"])), vocabulary
    )
    counts = [(bytes(row.word), row.n) for row in words_df.collect()]
    assert sorted(counts) == [(b" be", 3), (b" to", 1), (b"'s", 1), (b"to", 2)]


def test_decodes_edge_case_ids_without_shuffle(spark, library, vocabulary):
    truncated_ids = reference_token_ids(library, "😀")[:1]
    id_lists = [
        None,
        [],
        [None, 64, 10**6],
        [50256, *truncated_ids, 64],
        list(range(50257)),
    ]
    df = spark.createDataFrame(list(enumerate(id_lists)), "id int, ids array<int>")
    decoded_df = bpe.decode(df, vocabulary)
    assert "hashpartitioning" not in physical_plan(decoded_df)
    full_vocabulary_text = library.decode(id_lists[-1], skip_special_tokens=False)
    expected = ["", "", "a", "<|endoftext|>�a", full_vocabulary_text]
    assert_same_rows(decoded_df.collect(), enumerate(expected))


@pytest.mark.parametrize("compiled", [True, False])
def test_digest_plan_avoids_lambdas_and_string_arrays(
    spark, library, vocabulary, compiled
):
    id_lists = [list(range(size)) for size in (0, 1, 7, 8, 9, 1023, 1024, 1025, 50257)]
    expected = []
    for ids in id_lists:
        parts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.append(
            (len(ids), *(sha256(part.encode()).hexdigest() for part in parts))
        )
    with setting(spark, "spark.sql.codegen.wholeStage", compiled):
        df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
        digests_df = with_digests(df, vocabulary)
        assert_same_rows(digests_df.collect(), expected)
        plan = physical_plan(digests_df)
    assert "BroadcastHashJoin" in plan
    assert "lambdafunction" not in plan
    assert "array<string>" not in plan


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_round_trip_matches_reference_on_sample_data(
    spark, library, sample_dir, sample_rows
):
    def compute_digests(text):
        ids = reference_token_ids(library, text)
        parts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return len(ids), *(sha256(part.encode()).hexdigest() for part in parts)

    expected = [(row["doc_id"], *compute_digests(row["text"])) for row in sample_rows]
    assert_same_rows(token_round_trip(spark, sample_dir).collect(), expected)
