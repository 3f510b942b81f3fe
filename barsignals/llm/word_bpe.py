"""BPE encoding through a table of the corpus's distinct words, and decoding through a table of pieces.

A tokenizer that drops white space gives a word the same ids wherever it stands. So encoding takes three stages:

1. A task splits a block of texts into words. It lists the block's different words, and keeps an outline that has,
   for every position, the number of its word in that list.
2. The lists are shuffled by word, into buckets. Each bucket is a part of the word table: it encodes every word once,
   however many blocks ask for it, and joins the ids to their requests.
3. The answers are shuffled back to their block, whose outline puts them in position.

A block asks for a word once, so frequent words can't crowd a bucket. Requests, answers and outlines travel as
compressed packets. With a row for every word or token instead, the shuffles would be several times the corpus.
"""

import gc
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsignals.llm import arrays, packets
from barsignals.llm.frames import limit_batches, shuffle_partitions, texts_of
from barsignals.llm.vocabularies import Vocabulary

BLOCK_BYTES = 16 << 20
# A task holds a whole bucket of the word table, so there is at least one for this many bytes of text.
BUCKET_BYTES = 32 << 20
# The slot of a packet is where its words start in its block's list, or else this.
OUTLINE = -1
# In an outline, words count from 1 by frequency. Those that a block has once come last, in order, and share this.
NEXT_SINGLE = 0
# Within a block, this many bytes or words are worked on at once.
SLICE_ITEMS = 1 << 19
WORDS_PER_CALL = 1024
# Tokenizers whose ids depend on the white space between words give themselves away on this text.
PROBE = "One two\nthree, 4 \té"

_PACKETS = "bucket long, block binary, slot long, doc_ids array<long>, data binary"
_PACKET_SCHEMA = pa.schema(
    dict(
        bucket=pa.int64(),
        block=pa.binary(),
        slot=pa.int64(),
        doc_ids=pa.list_(pa.int64()),
        data=pa.binary(),
    )
)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Per document: `doc_id` and `ids`, as the tokenizer gives them for the whole text without special tokens.

    A text that is null or has no words has no ids. The number of buckets and `block_bytes` change only how the work
    is divided, never the result. Only tasks load the tokenizer; they fail if it keeps white space.
    Every row is answered, also with a null or repeated id; other columns are ignored; no rows give no rows.
    """
    limit_batches(docs.sparkSession)
    buckets = bucket_count(docs)
    # With its rows in a fixed order, a task that has to be repeated makes the same blocks again.
    ordered = texts_of(docs).sortWithinPartitions("doc_id", "text")
    requests = ordered.mapInArrow(partial(_split, buckets, block_bytes), _PACKETS)
    answers = requests.groupBy("bucket").applyInArrow(
        lambda bucket: _answer(vocabulary, bucket), _PACKETS
    )
    return answers.groupBy("block").applyInArrow(
        _assemble, "doc_id long, ids array<int>"
    )


def bucket_count(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """The parts of the word table: two for each shuffle partition, or as many more as the measured texts need."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        2 * shuffle_partitions(docs.sparkSession), text_bytes // bucket_bytes + 1
    )


def decode_ids(
    encoded: DataFrame, vocabulary: Vocabulary, output: str = "decoded"
) -> DataFrame:
    """Add the text of the column `ids`: their pieces, special ones included, joined by spaces.

    Unknown and null ids are left out, and a null list gives an empty text. The vocabulary bounds the table of pieces,
    so every task gets it and joins its ids to it without a shuffle.
    """
    if vocabulary.settings()["decoder"]:
        raise ValueError("this needs a tokenizer without a decoder of its own")
    by_id = vocabulary.pieces()
    table = encoded.sparkSession.createDataFrame(
        pa.table({"pieces": arrays.as_lists(by_id, np.array([len(by_id)]))})
    )
    pieces = F.transform("ids", lambda number: F.get(F.col(output), number))
    # A subquery may not stand inside a lambda, so it is a column first. The one-row generator fences off earlier
    # projections, so that Catalyst always merges these two, and the table is never copied into the rows.
    fenced = encoded.withColumn("ids", F.explode(F.array("ids")))
    return fenced.withColumn(output, table.scalar()).withColumn(
        output, F.concat_ws(" ", pieces)
    )


def _check_ignores_white_space(tokenizer: Tokenizer) -> None:
    encode = partial(tokenizer.encode, add_special_tokens=False)
    probe = " ".join(
        [
            PROBE,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
    )
    if encode(probe).ids != [
        number for word in probe.split() for number in encode(word).ids
    ]:
        raise ValueError("this needs a tokenizer that drops white space")


def _split(
    buckets: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = arrays.sized_batches(batches, "text", min(SLICE_ITEMS, block_bytes))
    for number, block in enumerate(arrays.grouped_batches(slices, block_bytes)):
        yield _block_packets(
            block, buckets, seed=TaskContext.get().partitionId() << 32 | number
        )
        arrays.release_memory()


def _block_packets(
    block: Iterator[pa.RecordBatch], buckets: int, seed: int
) -> pa.RecordBatch:
    """A block's outline, and a request to every bucket that has some of its words."""
    doc_ids, words = _read_block(block)
    arrays.release_memory()
    repeats = np.bincount(words.codes)
    by_frequency = np.argsort(-repeats, kind="stable")
    numbers = np.where(repeats > 1, np.argsort(by_frequency) + 1, NEXT_SINGLE).astype(
        np.uint32
    )
    homes = (arrays.hash_strings(words.distinct) % np.uint64(buckets)).astype(
        np.uint32
    )[by_frequency]
    letters, offsets = arrays.string_bytes(
        words.distinct.take(by_frequency[np.argsort(homes, kind="stable")])
    )
    outline = packets.pack(words.counts, homes, numbers[words.codes])
    name = xxhash.xxh3_128(outline + letters.tobytes(), seed)

    asked, sizes = np.unique(homes, return_counts=True)
    rows = [(name.intdigest() % buckets, name.digest(), OUTLINE, doc_ids, outline)]
    for bucket, (first, last) in zip(
        asked.tolist(), pairwise(arrays.offsets_of(sizes).tolist())
    ):
        request = packets.pack(
            np.diff(offsets[first : last + 1]), letters[offsets[first] : offsets[last]]
        )
        rows.append((bucket, name.digest(), first, None, request))
    return pa.record_batch(list(map(list, zip(*rows))), schema=_PACKET_SCHEMA)


def _read_block(
    block: Iterator[pa.RecordBatch],
) -> tuple[list[int | None], arrays.Words]:
    doc_ids, words = zip(
        *(
            (batch["doc_id"].to_pylist(), arrays.split_words(batch["text"]))
            for batch in block
        )
    )
    return list(chain.from_iterable(doc_ids)), arrays.join_words(words)


def _answer(vocabulary: Vocabulary, bucket: pa.Table) -> pa.Table:
    """Replace the words of a bucket's requests by their ids. Outlines are only passing through."""
    _forget_earlier_tasks()
    data = bucket["data"].to_pylist()
    asking = np.flatnonzero(bucket["slot"].to_numpy() != OUTLINE)
    if not len(asking):
        return bucket
    lengths, letters = zip(*(packets.unpack(data[row]) for row in asking))
    asked = arrays.strings_from(
        np.concatenate(letters, dtype=np.uint8),
        arrays.offsets_of(np.concatenate(lengths)),
    )
    words = asked.dictionary_encode()
    joined = _encode_words(vocabulary, words.dictionary).take(words.indices)
    ids = joined.values.to_numpy()
    offsets = joined.offsets.to_numpy()
    for row, (first, last) in zip(
        asking, pairwise(arrays.offsets_of(np.array(list(map(len, lengths)))))
    ):
        data[row] = packets.pack(
            np.diff(offsets[first : last + 1]), ids[offsets[first] : offsets[last]]
        )
    return bucket.set_column(bucket.schema.get_field_index("data"), "data", [data])


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.ListArray:
    _check_ignores_white_space(vocabulary.tokenizer)
    encode = partial(vocabulary.tokenizer.encode_batch_fast, add_special_tokens=False)
    calls = (
        encode(words[at : at + WORDS_PER_CALL].to_pylist())
        for at in range(0, len(words), WORDS_PER_CALL)
    )
    return pa.concat_arrays(
        [pa.array([word.ids for word in call], pa.list_(pa.int32())) for call in calls]
    )


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _forget_earlier_tasks()
    block = pa.Table.from_batches(batches).sort_by("slot")
    (counts, homes, numbers), *answers = map(packets.unpack, block["data"].to_pylist())
    lengths, ids = (
        np.concatenate(parts, dtype=np.int32)
        for parts in zip([homes[:0]] * 2, *answers)
    )
    if len(lengths) != len(homes):
        raise RuntimeError(
            "a block lacks answers; its task was repeated on other rows than the first time"
        )
    singles = np.flatnonzero(numbers == NEXT_SINGLE)
    numbers[singles] = np.arange(len(homes) - len(singles), len(homes)) + 1
    table = arrays.as_lists(ids, lengths).take(
        np.argsort(np.argsort(homes, kind="stable"))
    )
    doc_ids = block["doc_ids"][0].values
    offsets = arrays.offsets_of(counts)
    for first, last in arrays.spans(counts, SLICE_ITEMS):
        placed = table.take(numbers[offsets[first] : offsets[last]] - 1)
        by_text = pa.ListArray.from_arrays(
            placed.offsets.take(arrays.offsets_of(counts[first:last])), placed.values
        )
        yield pa.record_batch({"doc_id": doc_ids[first:last], "ids": by_text})


def _forget_earlier_tasks() -> None:
    """A tokenizer is large but looks small to Python, which would be slow to collect those of earlier tasks."""
    gc.collect()
    arrays.release_memory()
