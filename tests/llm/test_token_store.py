"""Tests for the token store: write/read round trips and random access to single documents."""

import json
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from studyloom.llm.queries import stored_token_ids
from studyloom.llm.token_store import MAGIC, read_token_store, write_token_store
from studyloom.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import documents, frame, generate_text


def test_token_ids_round_trip_in_order_across_shards(scattered, odd_corpus, encode):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(documents()):
        token_ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(token_ids), crc32(token_ids.tobytes())))
        start += len(token_ids)
    assert (
        sorted(row[:4] for row in stored_token_ids(scattered, odd_corpus).collect())
        == expected
    )


def test_reads_short_document_by_offset_with_shared_dictionary(spark, tmp_path, encode):
    store_dir = tmp_path / "a store"
    write_token_store(
        frame(spark, [(n, generate_text(n, 30)) for n in range(800)]),
        str(store_dir),
        get_tokenizer_path(),
        end_id=2,
    )
    dictionary = (store_dir / "dictionary.zdict").read_bytes()
    manifest = json.loads((store_dir / "manifest.json").read_text())
    (entry,) = pq.read_table(
        store_dir / "index", filters=[("doc_id", "=", 123)]
    ).to_pylist()
    shard_path = store_dir / "shards" / entry["shard"]
    shard_bytes = shard_path.read_bytes()
    token_ids = np.array([*encode(generate_text(123, 30)), 2], manifest["id_type"])
    assert manifest["dictionary_sha256"] == sha256(dictionary).hexdigest()
    assert shard_bytes.startswith(MAGIC + sha256(dictionary).digest())
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    assert (
        decompressor.decompress(
            shard_bytes[entry["byte_offset"] :][: entry["byte_length"]]
        )
        == token_ids.tobytes()
    )
    assert entry["byte_length"] < 0.8 * len(zstandard.compress(token_ids.tobytes()))

    # Simulate a partial shard left by a failed task, then a header with a mismatched dictionary hash.
    (store_dir / "shards" / "part-00000000-lost.bin").write_bytes(shard_bytes[:100])
    selected_df = read_token_store(spark, str(store_dir), col("doc_id").isin(123, 700))
    assert [row.doc_id for row in sorted(selected_df.collect())] == [123, 700]
    assert min(selected_df.collect()).ids == token_ids.astype("<u4").tobytes()
    shard_path.write_bytes(MAGIC + bytes(32) + shard_bytes[40:])
    with pytest.raises(PythonException, match="dictionary"):
        selected_df.collect()
    with pytest.raises(FileExistsError):
        write_token_store(
            frame(spark, []), str(store_dir), get_tokenizer_path(), end_id=2
        )


def test_writes_duplicate_rows_null_doc_ids_and_32_bit_token_ids(scattered, tmp_path):
    docs_df = frame(scattered, [(None, "a"), (2, "a"), (2, "a"), (1, None)])
    write_token_store(docs_df, str(tmp_path), get_tokenizer_path(), end_id=70_000)
    rows = read_token_store(scattered, str(tmp_path)).orderBy("start").collect()
    assert [row[:3] for row in rows] == [(1, 0, 1), (2, 1, 2), (2, 3, 2), (None, 5, 2)]
    assert all(np.frombuffer(row.ids, "<u4")[-1] == 70_000 for row in rows)
