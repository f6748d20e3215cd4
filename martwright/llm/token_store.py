"""A compressed file format for token ids with access to single documents.

A store is a folder of `.tok` files. All files share one zstandard dictionary,
trained on serialised id arrays, so that even a short document compresses well
on its own; every document is one zstandard frame. A file holds, in this order:

- 8 bytes `MWTOKEN1`, the SHA-256 hash of the dictionary (32 bytes), the bytes per id (8 bytes);
- the compressed documents;
- the index: per document its id, the number of token ids and the end of its frame (3 x 8 bytes);
- the number of documents (8 bytes).

Numbers are little-endian. The dictionary lies beside the files under its hash.
The documents of a store are in ascending id order, within and across files.

Files are written by tasks, each attempt under a name of its own; only the
files that successful attempts report belong to the store, so a lost executor
leaves at most an unlisted file.

Defined cases: a null text is an empty one, which holds its end id only; a null
document id is stored as the smallest bigint and comes first; repeated rows are
stored as often as they occur; an empty table gives an empty store.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.tokens import text_encoder
from martwright.llm.words import map_texts, utf8

MAGIC = b"MWTOKEN1"
HEADER = len(MAGIC) + 32 + 8
NO_ID = -(2**63)


@dataclass
class Store:
    """The files of a store in document order, as (name, documents, token ids)."""

    folder: str
    dictionary: bytes
    files: list[tuple[str, int, int]]


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def train_dictionary(samples: list[bytes], size: int = 64 * 1024) -> bytes:
    """A dictionary for short id arrays; with too few samples, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def _sample(documents: DataFrame, encode, dtype: str, text_col: str, sample_docs: int, sample_bytes: int) -> list[bytes]:
    """Serialised ids of about `sample_docs` documents, at most `sample_bytes` of each."""
    count = documents.count()
    some = documents.sample(min(1.0, sample_docs / max(count, 1)), seed=7).limit(2 * sample_docs)
    row = lambda text: [(np.frombuffer(encode(text), "<u4").astype(dtype).tobytes()[:sample_bytes],)]
    return [bytes(r[0]) for r in map_texts(some, [], text_col, row, "ids binary").collect()]


def write_store(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_width: int = 4,
    files: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_docs: int = 2000,
    sample_bytes: int = 16 * 1024,
) -> Store:
    """Encode every text and write the ids to `folder`, a new folder that all executors reach.

    `id_width` is 2 or 4 bytes an id. Only the dictionary is fitted on a sample; it
    affects the size of the files, never their content.
    """
    spark = documents.sparkSession
    encode, dtype = text_encoder(spark, tokenizer_file, end_id), f"<u{id_width}"
    dictionary = train_dictionary(_sample(documents, encode, dtype, text_col, sample_docs, sample_bytes))
    digest = hashlib.sha256(dictionary).digest()
    system, path = _open(folder)
    system.create_dir(path)
    with system.open_output_stream(f"{path}/{digest.hex()}.dictionary") as f:
        f.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        name, index, tokens, out = f"{uuid.uuid4().hex}.tok", [], 0, None
        press = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary))
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if out is None:
                    out = system.open_output_stream(f"{path}/{name}")
                    out.write(MAGIC + digest + struct.pack("<q", id_width))
                    end = HEADER
                ids = np.frombuffer(encode(text.as_py()), "<u4")
                if id_width == 2 and ids.max() >> 16:
                    raise ValueError("an id needs more than 2 bytes; use id_width=4")
                ids = ids.astype(dtype)
                end += out.write(press.compress(ids.tobytes()))
                index.append((NO_ID if doc_id is None else doc_id, len(ids), end))
                tokens += len(ids)
        if out is not None:
            out.write(np.array(index, "<i8").tobytes() + struct.pack("<q", len(index)))
            out.close()
            row = [[TaskContext.get().partitionId()], [name], [len(index)], [tokens]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], names=["part", "name", "docs", "tokens"])

    parts = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        documents.select(F.col(id_col).cast("bigint").alias("id"), utf8(text_col).alias("text"))
        .withColumn("row", F.monotonically_increasing_id())
        .repartitionByRange(parts, "id", "row")
        .sortWithinPartitions("id")
    )
    written = ordered.select("id", "text").mapInArrow(write, "part bigint, name string, docs bigint, tokens bigint").collect()
    return Store(folder, dictionary, [(r.name, r.docs, r.tokens) for r in sorted(written)])


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, file: pa.NativeFile, dictionary: bytes):
        self.file = file
        head = file.read_at(HEADER, 0)
        if head[:8] != MAGIC or head[8:40] != hashlib.sha256(dictionary).digest():
            raise ValueError("not a token file of this dictionary")
        self.dtype = f"<u{struct.unpack('<q', head[40:])[0]}"
        size = file.size()
        count = struct.unpack("<q", file.read_at(8, size - 8))[0]
        self.index = np.frombuffer(file.read_at(24 * count, size - 8 - 24 * count), "<i8").reshape(-1, 3)
        self.ends = np.concatenate([[HEADER], self.index[:, 2]])
        self.press = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def ids(self, position: int) -> np.ndarray:
        """Token ids of the document at a position, reading only its own frame."""
        return self.block(position, position + 1)[0]

    def block(self, begin: int, end: int) -> list[np.ndarray]:
        """Token ids of neighbouring documents, from one read."""
        ends = (self.ends[begin : end + 1] - self.ends[begin]).tolist()
        data = memoryview(self.file.read_at(ends[-1], int(self.ends[begin])))
        return [np.frombuffer(self.press.decompress(data[a:b]), self.dtype) for a, b in zip(ends, ends[1:])]


def read_store(spark: SparkSession, store: Store) -> DataFrame:
    """One row per document, from the files: doc_id, start (ids of all documents
    before it), n_tokens and the ids as little-endian unsigned 32-bit integers."""
    starts = accumulate((tokens for _, _, tokens in store.files), initial=0)
    files = [(name, start) for (name, _, _), start in zip(store.files, starts)]
    folder, dictionary = store.folder, store.dictionary
    names = ["doc_id", "start", "n_tokens", "ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        for name, start in (r.values() for batch in batches for r in batch.to_pylist()):
            with system.open_input_file(f"{path}/{name}") as f:
                tokens = TokenFile(f, dictionary)
                for at in range(0, len(tokens.index), 1000):
                    part = tokens.index[at : at + 1000]
                    ids = [i.astype("<u4").tobytes() for i in tokens.block(at, at + len(part))]
                    begin = start + np.concatenate([[0], np.cumsum(part[:-1, 1])])
                    start += int(part[:, 1].sum())
                    doc_id = pa.array(part[:, 0], mask=part[:, 0] == NO_ID)
                    columns = [doc_id, pa.array(begin, pa.int64()), pa.array(part[:, 1]), pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = spark.sparkContext.parallelize(files, max(1, len(files))).toDF("name string, start bigint")
    return rows.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ids of `read_store` by their CRC-32."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
