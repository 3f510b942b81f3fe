"""Store a tokenized corpus as raw binary shards, with a minimal perfect hash index from document keys to token ids.

A store is a directory with the layout below. All binary values are little-endian.

* `shards/N.ids`: raw token ids, sorted by ascending `doc_id` within and across shards.
* `index/N.mph`: hash partition N of the index: its key count (8 bytes), the perfect hash pilots, and one
  `RECORD_DTYPE` record per slot. The record's fingerprint is used to reject keys that are not in the store.
* `keys/`: the `doc_id` and `copy` of every document, as Parquet. `copy` is a 0-based row number within each id.
* `manifest.json`: written last as the commit marker, so an incomplete store cannot be opened.

Tasks read and write the binary files through `pyarrow.fs`, so the directory must be on a file system it supports.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignals.llm import arrays, perfect_hash
from barsignals.llm.byte_bpe import ByteEncoder
from barsignals.llm.frames import skew_aware_join, select_texts, workspace
from barsignals.llm.perfect_hash import PILOT_DTYPE
from barsignals.llm.vocabularies import Vocabulary
from barsignals.sources.locations import Location
from barsignals.sources.scratch import materialize

MANIFEST_FILE = "manifest.json"
KEYS_PER_PARTITION = 250_000
KEY_COUNT_DTYPE = np.dtype("<i8")
# `start` is a document's global token offset in the store; `offset` is its token offset within its shard.
RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<i4"),
        ("n_tokens", "<i4"),
    ]
)
ADDRESS_FIELDS = RECORD_DTYPE.names[1:]
# Must match the seed used by Spark's xxhash64.
KEY_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """A handle to a token store: its URI, the NumPy dtype of its token ids, and its number of index partitions."""

    uri: str
    id_type: str
    parts: int

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes four small reads at any store size, and no Spark job."""
        key = KEY_SEED
        for value in [copy] if doc_id is None else [doc_id, copy]:
            key = xxhash.xxh64_intdigest(struct.pack("<q", value), key)
        keys = np.array([key], np.uint64)
        with _open(
            self.uri, _index_partition_path(int(keys.view(np.int64)[0]) % self.parts)
        ) as index:
            key_count = int(_read_array(index, KEY_COUNT_DTYPE, 0, 1)[0])
            if not key_count:
                return None
            bucket = perfect_hash.compute_buckets(keys, key_count)[0]
            pilot = _read_array(
                index,
                PILOT_DTYPE,
                KEY_COUNT_DTYPE.itemsize + bucket * PILOT_DTYPE.itemsize,
                1,
            )
            slot = perfect_hash.compute_slots(keys, pilot, key_count)[0]
            record = _read_array(
                index,
                RECORD_DTYPE,
                _records_offset(key_count) + slot * RECORD_DTYPE.itemsize,
                1,
            )[0]
        if record["fingerprint"] != key:
            return None
        with _open(self.uri, _shard_path(record["shard"])) as shard:
            return self._ids(shard, record["offset"], record["n_tokens"])

    def keys(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{unquote(self.uri)}/keys")

    def read(self, keys: DataFrame) -> DataFrame:
        """Look up documents by `doc_id` and `copy`, adding `start`, `n_tokens` and `ids`. Unmatched keys are dropped.

        `ids` is a binary column of little-endian uint32 token ids, including the end-of-document id.
        """
        partitioned_keys = _add_key_and_partition(
            keys.select("doc_id", "copy"), self.parts
        ).repartition("part")
        addresses = partitioned_keys.sortWithinPartitions("part").mapInArrow(
            self._find,
            "doc_id long, copy long, start long, offset long, shard int, n_tokens int",
        )
        by_shard = addresses.repartition("shard").sortWithinPartitions(
            "shard", "offset"
        )
        return by_shard.mapInArrow(
            self._fetch, "doc_id long, copy long, start long, n_tokens long, ids binary"
        )

    def _find(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_part = None
        for part, rows in _split_batches_by_key(batches, "part"):
            if part != cached_part:
                with _open(self.uri, _index_partition_path(part)) as index:
                    cached_part, key_count = part, int(
                        _read_array(index, KEY_COUNT_DTYPE, 0, 1)[0]
                    )
                    pilots = _read_array(
                        index,
                        PILOT_DTYPE,
                        KEY_COUNT_DTYPE.itemsize,
                        perfect_hash.pilot_count(key_count),
                    )
                    records = _read_array(
                        index, RECORD_DTYPE, _records_offset(key_count), key_count
                    )
            if key_count:
                keys = rows["key"].to_numpy().view(np.uint64)
                candidates = records[
                    perfect_hash.compute_slots(
                        keys,
                        pilots[perfect_hash.compute_buckets(keys, key_count)],
                        key_count,
                    )
                ]
                columns = {"doc_id": rows["doc_id"], "copy": rows["copy"]} | {
                    n: candidates[n].copy() for n in ADDRESS_FIELDS
                }
                yield pa.record_batch(columns).filter(candidates["fingerprint"] == keys)

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch token ids, coalescing nearby documents in a shard into a single read."""
        for shard_id, rows in _split_batches_by_key(batches, "shard"):
            offsets = rows["offset"].to_numpy()
            ends = offsets + rows["n_tokens"].to_numpy()
            with _open(self.uri, _shard_path(shard_id)) as shard:
                for start, stop in arrays.chunk_ranges(
                    np.diff(offsets, append=ends[-1]), arrays.BATCH_BYTES // 4
                ):
                    base_offset, chunk = offsets[start], slice(start, stop)
                    ids = self._ids(
                        shard, base_offset, ends[stop - 1] - base_offset
                    ).astype("<u4")
                    payloads = [
                        ids[a:b].tobytes()
                        for a, b in zip(
                            offsets[chunk] - base_offset, ends[chunk] - base_offset
                        )
                    ]
                    result = rows[chunk].select(["doc_id", "copy", "start"])
                    result = result.append_column(
                        "n_tokens", pa.array(ends[chunk] - offsets[chunk])
                    )
                    yield result.append_column("ids", pa.array(payloads))

    def _ids(self, shard: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        dtype = np.dtype(self.id_type)
        return _read_array(shard, dtype, int(offset) * dtype.itemsize, count)


def write_token_store(
    docs: DataFrame, path: str, vocabulary: Vocabulary, end_id: int
) -> TokenStore:
    """Encode every row with a byte-level tokenizer, append `end_id` to each, and write a new store at `path`.

    A null or empty text is encoded as `end_id` alone. Null document ids sort last, and duplicate ids are ordered by
    text hash. Other columns are ignored, and empty input produces an empty store. Token ids are stored as uint16 if
    the whole vocabulary fits, otherwise as uint32. Raises `FileExistsError` if `path` already exists.
    """
    spark = docs.sparkSession
    encoder = ByteEncoder(vocabulary)
    store_dir = Location(spark, path)
    if store_dir.exists():
        raise FileExistsError(path)
    uri = store_dir.uri()
    id_type = "<u2" if max(encoder.id_count, end_id + 1) <= 1 << 16 else "<u4"
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    partitioned_docs = (
        select_texts(docs)
        .withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
    )
    with workspace(spark):
        write_shard = partial(_write_shard, uri, encoder, end_id, id_type)
        shard_entries = partitioned_docs.sortWithinPartitions(*sort_keys).mapInArrow(
            write_shard, "doc_id long, shard int, row long, offset long, n_tokens long"
        )
        entries = materialize(
            _numbered(materialize(shard_entries, "shard-contents")), "index-entries"
        )
        num_rows, num_shards = entries.agg(
            F.count("*"), F.coalesce(F.max("shard") + 1, F.lit(1))
        ).first()
        store = TokenStore(
            uri, id_type, max(num_shards, -(-num_rows // KEYS_PER_PARTITION))
        )
        all_partitions = spark.range(store.parts).toDF("part").groupBy("part")
        cogrouped = (
            _add_key_and_partition(entries, store.parts)
            .groupBy("part")
            .cogroup(all_partitions)
        )
        num_indexed = (
            cogrouped.applyInArrow(partial(_write_index_partition, uri), "keys long")
            .agg(F.sum("keys"))
            .first()[0]
        )
        if num_indexed != num_rows:
            raise RuntimeError(f"{num_indexed} of {num_rows} documents were indexed")
        entries.select("doc_id", "copy").write.parquet(f"{path}/keys")
    store_dir.publish(
        MANIFEST_FILE, json.dumps({"id_type": id_type, "parts": store.parts})
    )
    return store


def open_token_store(spark: SparkSession, path: str) -> TokenStore:
    store_dir = Location(spark, path)
    if not (store_dir / MANIFEST_FILE).exists():
        raise FileNotFoundError(f"no finished token store at {path}")
    return TokenStore(
        store_dir.uri(), **json.loads((store_dir / MANIFEST_FILE).read_text())
    )


def _numbered(shard_entries: DataFrame) -> DataFrame:
    """Add `start` and `copy`. The single-partition window only sees shard totals, one row per shuffle partition."""
    preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = shard_entries.groupBy("shard").agg(
        F.count("*").alias("rows"), F.sum("n_tokens").alias("ids")
    )
    shard_offsets = totals.select(
        "shard",
        *(
            F.coalesce(F.sum(n).over(preceding), F.lit(0)).alias(n)
            for n in ("rows", "ids")
        ),
    )
    entries = shard_entries.join(F.broadcast(shard_offsets), "shard").withColumns(
        {
            "start": F.expr("ids + offset"),
            "row": F.expr("rows + row"),
            "id_or_null": F.struct("doc_id"),
        }
    )
    id_stats = entries.groupBy("id_or_null").agg(
        F.min("row").alias("first_row"), F.count("*").alias("fanout")
    )
    joined = skew_aware_join(
        entries,
        materialize(id_stats.where("fanout > 1"), "repeated-ids"),
        "id_or_null",
        "row",
        "left",
    )
    return joined.selectExpr(
        "doc_id", "coalesce(row - first_row, 0) AS copy", *ADDRESS_FIELDS
    )


def _add_key_and_partition(keys: DataFrame, num_partitions: int) -> DataFrame:
    typed = keys.withColumns(
        {name: F.col(name).cast("long") for name in ("doc_id", "copy")}
    )
    return typed.withColumn("key", F.xxhash64("doc_id", "copy")).withColumn(
        "part", F.pmod("key", F.lit(num_partitions))
    )


def _write_shard(
    uri: str,
    encoder: ByteEncoder,
    end_id: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bounded_batches = arrays.split_batches_by_size(batches, "text")
    if (first_batch := next(bounded_batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    rows_written = 0
    tokens_written = 0
    with _create_file_atomically(uri, _shard_path(shard_id)) as shard:
        for batch in chain([first_batch], bounded_batches):
            ids, offsets = encoder.encode(batch["text"])
            shard.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
            token_counts = np.diff(offsets).astype(np.int64) + 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard_id, np.int32),
                    "row": rows_written + np.arange(len(batch)),
                    "offset": tokens_written
                    + arrays.segment_offsets(token_counts)[:-1],
                    "n_tokens": token_counts,
                }
            )
            rows_written, tokens_written = rows_written + len(
                batch
            ), tokens_written + int(token_counts.sum())


def _write_index_partition(uri: str, entries: pa.Table, part: pa.Table) -> pa.Table:
    keys = entries["key"].to_numpy().view(np.uint64)
    pilots = perfect_hash.find_pilots(keys)
    records = np.zeros(len(keys), RECORD_DTYPE)
    slots = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, len(keys))], len(keys)
    )
    records["fingerprint"][slots] = keys
    for name in ADDRESS_FIELDS:
        records[name][slots] = entries[name].to_numpy()
    with _create_file_atomically(
        uri, _index_partition_path(part["part"][0].as_py())
    ) as index:
        index.write(
            np.array(len(keys), KEY_COUNT_DTYPE).tobytes()
            + pilots.tobytes()
            + records.tobytes()
        )
    return pa.table({"keys": [len(keys)]})


@contextmanager
def _create_file_atomically(uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success. Task retries are idempotent, as they write the same bytes."""
    fs, path = pyarrow.fs.FileSystem.from_uri(f"{uri}/{name}")
    fs.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, path)


def _open(uri: str, name: str) -> pa.NativeFile:
    fs, path = pyarrow.fs.FileSystem.from_uri(f"{uri}/{name}")
    return fs.open_input_file(path)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, byte_offset: int, count: int
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, int(byte_offset)), dtype, count
    )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        values = batch[column].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(arrays.run_start_mask(values)), len(values)]
        ):
            yield int(values[start]), batch[start:end]


def _records_offset(key_count: int) -> int:
    return (
        KEY_COUNT_DTYPE.itemsize
        + perfect_hash.pilot_count(key_count) * PILOT_DTYPE.itemsize
    )


def _shard_path(shard_id: int) -> str:
    return f"shards/{shard_id:06d}.ids"


def _index_partition_path(partition_id: int) -> str:
    return f"index/{partition_id:06d}.mph"
