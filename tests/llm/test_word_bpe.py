"""Test word-lookup encoding and token-lookup decoding against the reference tokenizer run on full texts."""

import random

import pytest
from pyspark.errors import PythonException

from barsignals.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from barsignals.llm.vocabularies import read_vocabulary
from barsignals.llm.word_bpe import bucket_count, decode_ids, encode_texts
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows, generate_text
from tests.support import collect_tuples

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    "A",
    "e",
    "́",
    "Σ",
    "İ",
    "'s",
    "12",
    "!",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
ROWS = [
    *(
        (n, "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n % 25)))
        for n in range(200)
    ),
    *((n, generate_text(n, 25_000)) for n in (300, 301)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(WORD_TOKENIZER)


@pytest.mark.parametrize("block_bytes", [40, 1 << 20])
def test_encode_and_decode_match_tokenizer(cramped, vocabulary, block_bytes):
    tokenizer = vocabulary.tokenizer
    tokenized_rows = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in ROWS
    ]
    encoded_df = encode_texts(make_documents(cramped, ROWS), vocabulary, block_bytes)
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in tokenized_rows
    ]
    assert sort_rows(collect_tuples(decode_ids(encoded_df, vocabulary))) == sort_rows(
        expected
    )


def test_decode_skips_unknown_and_null_ids(session, vocabulary):
    ids_df = session.sql(
        "VALUES (array(320, 99999, NULL, 49407)), (array(-1)), (array()), (NULL) AS t(ids)"
    )
    assert sorted(collect_tuples(decode_ids(ids_df, vocabulary).drop("ids"))) == [
        ("",),
        ("",),
        ("",),
        ("a</w> <|endoftext|>",),
    ]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]])
def test_handles_input_without_words(session, vocabulary, rows):
    decoded_df = decode_ids(
        encode_texts(make_documents(session, rows), vocabulary), vocabulary
    )
    assert sorted(collect_tuples(decoded_df)) == [
        (doc_id, [], "") for doc_id, _ in rows
    ]


def test_token_lookup_table_is_not_copied_per_row(session, vocabulary, capsys):
    decode_ids(
        session.range(3).selectExpr("array(int(id)) AS ids"), vocabulary
    ).explain()
    assert "lambdafunction(Subquery" in capsys.readouterr().out


def test_rejects_whitespace_preserving_tokenizer(session):
    with pytest.raises(PythonException, match="drops white space"):
        encode_texts(
            make_documents(session, [(1, "text")]), read_vocabulary(BYTE_TOKENIZER)
        ).collect()


def test_bucket_count_scales_with_text_size_beyond_partition_count(session):
    docs_df = make_documents(
        session, [(doc_id, "é" * 50) for doc_id in range(100)] + [(None, None)]
    )
    assert [bucket_count(docs_df, bucket_bytes) for bucket_bytes in (1 << 20, 300)] == [
        4,
        34,
    ]
