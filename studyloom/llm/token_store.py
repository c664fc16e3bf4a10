"""Storage for token ids in binary shards, with one zstandard frame per document and a shared dictionary.

The dictionary compresses even short frames well, and the index locates any frame with one seek. Store layout::

    dictionary.zdict   the shared dictionary
    shards/*.bin       magic bytes, the dictionary's SHA-256, then the frames in ascending doc_id order
    index/             Parquet: doc_id, start, n_tokens, shard, byte_offset, byte_length
    manifest.json      dictionary and tokenizer hashes, token id dtype and end token id; written last

Each task attempt writes a uniquely named shard, and only shards from committed tasks are indexed, so a lost executor
leaves an orphaned file at worst. The folder must be accessible through ``pyarrow.fs`` on every executor.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from studyloom.folders import list_children, qualify_path
from studyloom.llm.batches import slice_batches, split_bytes
from studyloom.llm.expressions import decodable_text
from studyloom.llm.rows import bounded_sample
from studyloom.llm.tokenizing import ID_TYPE, Encoder
from studyloom.operators.staging import stage

MAGIC = b"SLTOKZ01"

_SHORT_TEXT_BYTES = 8192
_FRAME_SCHEMA = "doc_id long, start long, n_tokens long, shard string, byte_offset long, byte_length long"
_TOKENS_PER_READ = 1 << 20


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_bytes: int = 1 << 16,
    max_training_docs: int = 2000,
    compression_level: int = 3,
) -> None:
    """Tokenize each row's text, append ``end_id`` and write a token store to ``folder``, which must be new or empty.

    The dictionary is trained on at most ``max_training_docs`` short documents, since those benefit from it; with too
    few samples it is empty. A null or empty text is stored as ``end_id`` alone. Rows with a duplicate ``doc_id`` are
    all written, ordered by text hash, and null ids sort last. Other columns are ignored. Empty input produces a store
    with no shards.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if list_children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
    encoder = Encoder(spark, tokenizer_path)

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids, offsets = encoder.encode(batch["text"], end_id)
            arrays = split_bytes(ids.astype(id_type), offsets).cast(pa.binary())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets), "ids": arrays}
            )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), decodable_text().alias("text")
    )
    training_docs = bounded_sample(
        texts.filter(octet_length("text") <= _SHORT_TEXT_BYTES),
        max_training_docs,
        docs.count(),
    )
    samples = (
        training_docs.mapInArrow(serialize, "doc_id long, n_tokens long, ids binary")
        .toArrow()["ids"]
        .to_pylist()
    )
    dictionary = _train_dictionary(samples, dictionary_bytes, compression_level)

    filesystem, root = _open(folder)
    filesystem.create_dir(f"{root}/shards")
    _write_file(f"{folder}/dictionary.zdict", dictionary)
    index = _sort_by_doc_id(texts).mapInArrow(
        lambda batches: _write_shard(
            serialize(batches), folder, dictionary, compression_level
        ),
        _FRAME_SCHEMA,
    )
    _with_global_offsets(stage(index)).write.parquet(f"{folder}/index")
    manifest = {
        "dictionary_sha256": sha256(dictionary).hexdigest(),
        "tokenizer_sha256": sha256(Path(tokenizer_path).read_bytes()).hexdigest(),
        "id_type": id_type,
        "end_id": end_id,
    }
    _write_file(f"{folder}/manifest.json", json.dumps(manifest, indent=2).encode())


def read_token_store(
    spark: SparkSession, folder: str, predicate: Column | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``byte_length`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. ``predicate`` filters the index, and only matching frames are
    read. Reading fails if the dictionary hash in a shard or the manifest does not match the store's dictionary.
    """
    folder = qualify_path(spark, folder)
    manifest = json.loads(_read_file(f"{folder}/manifest.json"))
    dictionary = _read_file(f"{folder}/dictionary.zdict")
    if sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {folder} is not the one that the store was written with"
        )

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open(folder)
        header = _build_header(dictionary)
        decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)
        )
        for shard, entries in groupby(
            (entry for batch in batches for entry in batch.to_pylist()),
            itemgetter("shard"),
        ):
            with filesystem.open_input_file(f"{root}/shards/{shard}") as file:
                if file.read(len(header)) != header:
                    raise ValueError(
                        f"{shard} was not written with this store's dictionary"
                    )
                for read_batch in _coalesce_reads(entries):
                    offsets = np.cumsum([0, *read_batch["byte_length"].to_pylist()])
                    data = np.frombuffer(
                        file.read_at(offsets[-1], read_batch["byte_offset"][0].as_py()),
                        np.uint8,
                    )
                    decompressed = map(
                        decompressor.decompress, split_bytes(data, offsets).to_pylist()
                    )
                    ids = [
                        np.frombuffer(array, manifest["id_type"])
                        .astype(ID_TYPE)
                        .tobytes()
                        for array in decompressed
                    ]
                    yield read_batch.append_column("ids", pa.array(ids, pa.binary()))

    index = spark.read.schema(_FRAME_SCHEMA).parquet(f"{folder}/index")
    filtered_index = index if predicate is None else index.filter(predicate)
    schema = "doc_id long, start long, n_tokens long, byte_offset long, byte_length long, ids binary"
    return filtered_index.mapInArrow(read_frames, schema).drop("byte_offset")


def _train_dictionary(
    samples: list[bytes], dictionary_bytes: int, compression_level: int
) -> bytes:
    """Train a zstandard dictionary on the samples, or return an empty one if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=256, d=6, level=compression_level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _sort_by_doc_id(texts: DataFrame) -> DataFrame:
    """Sort globally by ``doc_id``, then text hash. The source partition id spreads identical rows to limit skew."""
    sort_keys = [col("doc_id").asc_nulls_last(), col("tie")]
    keyed = texts.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
    return (
        keyed.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    compression_level: int,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's frames and yield their index entries, with ``start`` relative to the shard."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        compression_level, dict_data=zstd_dict, write_checksum=True, write_dict_id=False
    )
    shard = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
    filesystem, root = _open(folder)
    with filesystem.open_output_stream(
        f"{root}/shards/{shard}", compression=None
    ) as file:
        byte_offset, token_offset = file.write(_build_header(dictionary)), 0
        for batch in chain([first_batch], batches):
            frames = list(map(compressor.compress, batch["ids"].to_pylist()))
            token_counts, frame_sizes = batch["n_tokens"].to_numpy(), np.array(
                list(map(len, frames)), np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": token_offset + np.cumsum(token_counts) - token_counts,
                    "n_tokens": token_counts,
                    "shard": pa.repeat(shard, len(batch)),
                    "byte_offset": byte_offset + np.cumsum(frame_sizes) - frame_sizes,
                    "byte_length": frame_sizes,
                }
            )
            byte_offset, token_offset = (
                byte_offset + file.write(b"".join(frames)),
                token_offset + token_counts.sum(),
            )


def _with_global_offsets(index: DataFrame) -> DataFrame:
    """Add the token count of all preceding shards to each ``start``. One row per shard is collected and broadcast."""
    shards = (
        index.groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"))
        .toArrow()
        .sort_by("shard")
    )
    token_counts = shards["tokens"].to_numpy()
    shard_offsets = pa.table(
        {"shard": shards["shard"], "earlier": np.cumsum(token_counts) - token_counts}
    )
    joined = index.join(
        broadcast(index.sparkSession.createDataFrame(shard_offsets)), "shard"
    )
    return joined.withColumn("start", col("start") + col("earlier")).select(
        *index.columns
    )


def _coalesce_reads(entries: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Group a shard's index entries into size-bounded batches of contiguous frames, so each batch takes one read."""
    schema = pa.schema(
        dict.fromkeys(
            ("doc_id", "start", "n_tokens", "byte_offset", "byte_length"), pa.int64()
        )
    )
    batch = [next(entries)]
    for entry in entries:
        is_contiguous = (
            entry["byte_offset"] == batch[-1]["byte_offset"] + batch[-1]["byte_length"]
        )
        if not is_contiguous or entry["start"] - batch[0]["start"] > _TOKENS_PER_READ:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch = []
        batch.append(entry)
    yield pa.RecordBatch.from_pylist(batch, schema)


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + sha256(dictionary).digest()


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_file(uri: str, content: bytes) -> None:
    filesystem, path = _open(uri)
    with filesystem.open_output_stream(path, compression=None) as file:
        file.write(content)


def _read_file(uri: str) -> bytes:
    filesystem, path = _open(uri)
    with filesystem.open_input_file(path) as file:
        return file.read()
