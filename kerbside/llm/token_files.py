"""Binary token files: blocks of token ids, bit- or byte-shuffled and compressed with Zstandard.

The token ids of all documents form one stream, sorted by ``doc_id`` and stored in a directory:

``data/*.planes``
    Contiguous ranges of the stream, split on document boundaries. A file is a sequence of *chunks*.
    A chunk is a fixed-size block of ids (the last in a file may be shorter), transposed into bit or
    byte planes, least significant first. Each plane is a Zstandard frame with a checksum.
    High-order planes that the block's maximum id does not need are omitted.
``chunks``
    The chunk index, in Parquet: ``file``, ``start`` (token offset in the stream), ``n_ids``,
    ``plane_bits``, ``byte_offset`` (within the file) and ``plane_bytes`` (size of each frame).
``documents``
    The document index, in Parquet and written last: ``file``, ``doc_id``, ``start``, ``n_tokens``.

Any document can be read by decompressing only its own chunks. Each task attempt writes uniquely
named files and the indexes reference only successful attempts, so writes tolerate executor loss.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.buffers import SLICE_BYTES, rebatch_by_size
from kerbside.llm.rows import text_or_empty
from kerbside.llm.tokens import ID_TYPE, DocumentEncoder
from kerbside.operators.skew import with_running_aggregate
from kerbside.sources import filesystem
from kerbside.workspace import materialize

_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)
_DOCUMENT_ENTRY_TYPE = pa.struct(
    {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()}
)
_CHUNK_ENTRY_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "n_ids": pa.int32(),
        "plane_bits": pa.int32(),
        "byte_offset": pa.int64(),
        "plane_bytes": pa.list_(pa.int32()),
    }
)

# Metadata a task emits for each file it writes. Start offsets are still relative to that file.
_FILE_REPORT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "number": pa.int32(),
        "file": pa.string(),
        "n_ids": pa.int64(),
        "documents": pa.list_(_DOCUMENT_ENTRY_TYPE),
        "chunks": pa.list_(_CHUNK_ENTRY_TYPE),
    }
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Token ids per chunk, bits per plane (1 or 8), and the file rollover threshold in ids."""

    block_ids: int = 1 << 16
    plane_bits: int = 8
    file_ids: int = 1 << 22

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or min(self.block_ids, self.file_ids) < 1:
            raise ValueError(
                "planes have 1 or 8 bits, and blocks and files at least one id"
            )


def compress_block(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Compress a block of token ids into one Zstandard frame per plane."""
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    frames = []
    for shift in range(0, max(1, int(ids.max()).bit_length()), plane_bits):
        plane = (ids >> shift).astype(np.uint8)
        frames.append(
            compressor.compress(np.packbits(plane & 1) if plane_bits == 1 else plane)
        )
    return frames


def decompress_block(frames: list[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    """Restore token ids from the frames produced by :func:`compress_block`."""
    ids = np.zeros(n_ids, ID_TYPE)
    for plane_index, frame in enumerate(frames):
        plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
        values = np.unpackbits(plane, count=n_ids) if plane_bits == 1 else plane
        ids |= values.astype(ID_TYPE) << plane_index * plane_bits
    return ids


def write_token_files(
    docs: DataFrame,
    encoder: DocumentEncoder,
    path: str,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize ``docs`` into a new directory ``path``, which PyArrow must reach from executors.

    Each row becomes a document; null or empty text yields only the end-of-document token. Null
    ``doc_id`` values sort last, and duplicates are ordered deterministically. Other columns are
    ignored, and empty input produces empty indexes.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, path):
        raise FileExistsError(path)
    filesystem.make_folder(spark, f"{path}/data")
    folder = filesystem.qualify_path(spark, f"{path}/data")

    write_partition = partial(_write, encoder=encoder, folder=folder, layout=layout)
    sort_keys = [col("doc_id").asc_nulls_last(), col("digest")]
    files = (
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .withColumns({"digest": xxhash64("text"), "salt": spark_partition_id()})
        .repartitionByRange(*sort_keys, "salt")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, from_arrow_schema(_FILE_REPORT_SCHEMA))
    )
    files = materialize(files, "token-files")
    files = with_running_aggregate(
        files, "before", "sum", "n_ids", keys=[], order=["number"], block=col("part")
    )
    global_start = col("start") + coalesce("before", lit(0))
    for index in ("chunks", "documents"):
        entries = files.select("file", "before", inline(index))
        entries.withColumn("start", global_start).drop("before").write.parquet(
            f"{path}/{index}"
        )


def _resolve_filesystem(url: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URL to a PyArrow filesystem and path."""
    scheme = urlsplit(url).scheme
    if scheme == "file":
        return LocalFileSystem(), url.removeprefix("file:")
    return FileSystem.from_uri(
        url.replace("s3a:", "s3:", 1) if scheme == "s3a" else url
    )


def _write(
    batches: Iterator[pa.RecordBatch],
    encoder: DocumentEncoder,
    folder: str,
    layout: TokenFileLayout,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for file_index, (doc_ids, lengths, ids) in enumerate(
        _iter_file_contents(batches, encoder, layout)
    ):
        file_name = f"{partition_id:06}-{file_index:04}-{uuid.uuid4().hex[:16]}.planes"
        fs, file_path = _resolve_filesystem(f"{folder}/{file_name}")
        chunks = []
        with fs.open_output_stream(file_path) as stream:
            for start in range(0, len(ids), layout.block_ids):
                block = ids[start : start + layout.block_ids]
                frames = compress_block(block, layout.plane_bits)
                frame_sizes = [len(frame) for frame in frames]
                chunks.append(
                    (start, len(block), layout.plane_bits, stream.tell(), frame_sizes)
                )
                stream.write(b"".join(frames))
        starts = np.cumsum(lengths) - lengths
        documents = list(zip(doc_ids, starts.tolist(), lengths.tolist(), strict=True))
        report = (partition_id, file_index, file_name, len(ids), documents, chunks)
        yield pa.record_batch([[value] for value in report], schema=_FILE_REPORT_SCHEMA)


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, layout: TokenFileLayout
) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Yield the document ids, document lengths and token ids for each output file."""
    doc_ids, lengths, token_ids = [], [], []
    for batch in rebatch_by_size(batches):
        encoded, offsets = encoder.encode(batch["text"])
        doc_ids += batch["doc_id"].to_pylist()
        lengths.append(np.diff(offsets))
        token_ids.append(encoded)
        if sum(map(len, token_ids)) >= layout.file_ids:
            yield doc_ids, np.concatenate(lengths), np.concatenate(token_ids)
            doc_ids, lengths, token_ids = [], [], []
    if doc_ids:
        yield doc_ids, np.concatenate(lengths), np.concatenate(token_ids)


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the document index at ``path``: ``file``, ``doc_id``, ``start`` and ``n_tokens``."""
    return spark.read.parquet(f"{path}/documents")


def read_token_files(
    spark: SparkSession, path: str, selected_docs: DataFrame | None = None
) -> DataFrame:
    """Read stored documents as ``doc_id``, ``start`` and ``ids`` (binary, see ``ID_TYPE``).

    ``selected_docs`` holds rows of :func:`document_index`, by default all of them. Only the chunks
    containing those documents are read.
    """
    selected_docs = (
        document_index(spark, path) if selected_docs is None else selected_docs
    )

    def group_by_file(index: DataFrame, output_col: str, *fields: str) -> DataFrame:
        entries = sort_array(collect_list(struct("start", *fields)))
        return index.groupBy("file").agg(entries.alias(output_col))

    chunks = spark.read.parquet(f"{path}/chunks")
    files = group_by_file(selected_docs, "documents", "n_tokens", "doc_id").join(
        group_by_file(
            chunks, "chunks", "n_ids", "plane_bits", "byte_offset", "plane_bytes"
        ),
        "file",
    )
    # The index is much smaller than the data files, so Spark would choose too few partitions.
    num_partitions = max(1, chunks.select("file").distinct().count())
    read_partition = partial(
        _read, folder=filesystem.qualify_path(spark, f"{path}/data")
    )
    return files.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            [file_entry] = batch.slice(row_index, 1).to_pylist()
            fs, file_path = _resolve_filesystem(f"{folder}/{file_entry['file']}")
            with fs.open_input_file(file_path) as stream:
                rows, buffered_bytes = [], 0
                for row in _read_documents(
                    stream, file_entry["documents"], file_entry["chunks"]
                ):
                    rows.append(row)
                    buffered_bytes += len(row["ids"])
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _DOCUMENT_SCHEMA)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, _DOCUMENT_SCHEMA)


def _read_documents(
    stream: pa.NativeFile, documents: list, chunks: list
) -> Iterator[dict]:
    """Yield documents with their token ids in one pass. Both lists must be sorted by ``start``."""
    chunk_iter = iter(chunks)
    block_start = 0
    block = np.empty(0, ID_TYPE)
    for document in documents:
        position, end = document["start"], document["start"] + document["n_tokens"]
        parts = []
        while position < end:
            if position >= block_start + len(block):
                chunk = next(
                    c for c in chunk_iter if position < c["start"] + c["n_ids"]
                )
                stream.seek(chunk["byte_offset"])
                frames = [stream.read(size) for size in chunk["plane_bytes"]]
                block_start = chunk["start"]
                block = decompress_block(frames, chunk["n_ids"], chunk["plane_bits"])
            parts.append(block[position - block_start : end - block_start])
            position += len(parts[-1])
        yield document | {"ids": b"".join(parts)}
