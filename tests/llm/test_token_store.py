"""Test the token store against the reference tokenizer, and test the minimal perfect hash."""

import random

import numpy as np
import pyarrow as pa
import pytest

from barsignals.llm import perfect_hash
from barsignals.llm.byte_bpe import ByteEncoder
from barsignals.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from barsignals.llm.token_store import open_token_store, write_token_store
from barsignals.llm.vocabularies import read_vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows, generate_text
from tests.support import make_df, collect_tuples

EOS_TOKEN_ID = 2
ROWS = (
    [(n * 7 % 50, generate_text(n, n * 3)) for n in range(50)]
    + [(77, f"copy {n % 9}") for n in range(30)]
    + EDGE_CASE_ROWS
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("tokens") / "a store"


@pytest.fixture(scope="module")
def store(cramped, vocabulary, folder):
    write_token_store(
        make_documents(cramped, ROWS), str(folder), vocabulary, EOS_TOKEN_ID
    )
    return open_token_store(cramped, str(folder))


@pytest.fixture(scope="module")
def stored(cramped, store):
    return sorted(store.read(store.keys(cramped)).collect(), key=lambda row: row.start)


def test_stored_token_ids_match_tokenizer(vocabulary, stored):
    tokenizer = vocabulary.tokenizer
    expected = [
        (
            doc_id,
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID],
        )
        for doc_id, text in ROWS
    ]
    assert sort_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored
    ) == sort_rows(expected)


def test_shards_contain_only_token_ids_in_document_order(stored, folder):
    assert [row.doc_id for row in stored] == sorted(
        (doc_id for doc_id, _ in ROWS), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored])[:-1],
    ]
    shards = [
        np.fromfile(path, "<u2") for path in sorted((folder / "shards").iterdir())
    ]
    assert len(shards) > 1 and np.concatenate(shards).astype(
        "<u4"
    ).tobytes() == b"".join(row.ids for row in stored)


def test_lookup_returns_documents_only_for_existing_keys(cramped, store, stored):
    assert all(
        store.get(row.doc_id, row["copy"]).astype("<u4").tobytes() == row.ids
        for row in stored
    )
    assert (
        all(store.get(doc_id) is None for doc_id in range(100, 300))
        and store.get(7, copy=1) is None
    )
    keys_df = make_df(cramped, "doc_id int, copy int", [(7, 0), (7, 1), (123, 0)])
    assert collect_tuples(store.read(keys_df).select("doc_id", "copy")) == [(7, 0)]


def test_rejects_overwrite_and_opening_incomplete_store(
    cramped, vocabulary, store, folder
):
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents(cramped, []), str(folder), vocabulary, EOS_TOKEN_ID
        )
    with pytest.raises(FileNotFoundError):
        open_token_store(cramped, str(folder / "shards"))


def test_empty_input_creates_empty_store(session, vocabulary, tmp_path):
    empty_store = write_token_store(
        make_documents(session, []), str(tmp_path / "store"), vocabulary, EOS_TOKEN_ID
    )
    assert (
        empty_store.read(empty_store.keys(session)).isEmpty()
        and empty_store.get(1) is None
    )


def test_pretokenization_preserves_token_ids(vocabulary):
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "\x85",
        "\x1c",
        "a",
        "é",
        "'s",
        "1",
        "<",
        "<|endoftext|>",
    ]
    rng = random.Random(3)
    encoder = ByteEncoder(vocabulary)
    tokenizer = vocabulary.tokenizer
    for batch_size in (1, 1500, 1500):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12)))
            for _ in range(batch_size)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [tokenizer.encode(text).ids for text in texts]
        assert [
            sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_byte_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteEncoder(read_vocabulary(WORD_TOKENIZER))


@pytest.mark.parametrize("count", [0, 1, 2, 3, 10, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    keys = np.arange(count, dtype=np.uint64) * np.uint64(3)
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.compute_buckets(keys, count)]
    assert sorted(perfect_hash.compute_slots(keys, pilots, count)) == list(range(count))
