"""Write token ids as Arrow files of equal-length sequences, and read any part back without copying.

Each task writes one range of documents: ``<name>.ids.arrow`` holds record
batches with the fixed-size lists ``ids`` and ``mask`` (false where the last
sequence is padded), ``<name>.docs.arrow`` the documents' ids, starts and
lengths.  Files get unique names and count only once their task has reported
them, so lost or repeated tasks leave no trace in the result.
"""

from __future__ import annotations

import itertools
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.llm.batches import pieces
from graphloom.llm.tokens import TextEncoder, tokenizer_json
from graphloom.session import materialize, scratch_path

TEXT_END = 1
SEQUENCE = 2048
ROWS_PER_BATCH = 256
FILES = "part bigint, name string, n_docs bigint, n_tokens bigint"


def sequence_schema(width: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(id_type, width)), ("mask", pa.list_(pa.bool_(), width))])


def sequence_batch(ids: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    """Rows of equal length; the last is filled with id 0 under a false mask."""
    width = schema.field("ids").type.list_size
    rows = -(-len(ids) // width)
    padded = np.zeros(rows * width, schema.field("ids").type.value_type.to_pandas_dtype())
    padded[:len(ids)] = ids
    mask = np.arange(len(padded)) < len(ids)
    return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(padded), width),
                                       pa.FixedSizeListArray.from_arrays(pa.array(mask), width)], schema=schema)


def write_part(batches: Iterator[pa.RecordBatch], folder: str, definition: str, end_id: int, width: int) -> dict | None:
    """Write the documents of one task in order; nothing is written for no documents."""
    filled = (part for batch in batches for part in pieces(batch, 1, 4 << 20))
    if (head := next(filled, None)) is None:
        return None
    encoder = TextEncoder.of(definition)
    small = encoder.tokenizer.get_vocab_size() <= 1 << 16
    schema = sequence_schema(width, pa.uint16() if small else pa.uint32())
    files, root = pafs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    name, n_docs, n_tokens, rest = uuid.uuid4().hex, 0, 0, np.zeros(0, np.uint32)
    index = pa.schema([("doc_id", head.schema.field(0).type), ("start", pa.int64()), ("n_tokens", pa.int64())])
    with (files.open_output_stream(f"{root}/{name}.ids.arrow") as ids_out, pa.ipc.new_file(ids_out, schema) as tokens,
          files.open_output_stream(f"{root}/{name}.docs.arrow") as docs_out, pa.ipc.new_file(docs_out, index) as docs):
        for part in itertools.chain([head], filled):
            ids, first = encoder.encode(part.column(1), end_id)
            docs.write_batch(pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(first[:-1] + n_tokens), pa.array(np.diff(first))], schema=index))
            n_docs, n_tokens = n_docs + part.num_rows, n_tokens + len(ids)
            rest = np.concatenate([rest, ids])
            step = width * ROWS_PER_BATCH
            for at in range(0, len(rest) - step + 1, step):
                tokens.write_batch(sequence_batch(rest[at:at + step], schema))
            rest = rest[len(rest) // step * step:]
        if len(rest):
            tokens.write_batch(sequence_batch(rest, schema))
    return {"name": name, "n_docs": n_docs, "n_tokens": n_tokens}


class TokenFile:
    """Random access to one part; a local file is mapped, not read."""

    def __init__(self, folder: str, name: str):
        files, root = pafs.FileSystem.from_uri(folder)
        path = f"{root}/{name}.ids.arrow"
        self.reader = pa.ipc.open_file(pa.memory_map(path) if isinstance(files, pafs.LocalFileSystem)
                                       else files.open_input_file(path))
        self.docs = pa.ipc.open_file(files.open_input_file(f"{root}/{name}.docs.arrow"))
        self.width = self.reader.schema.field("ids").type.list_size

    def tokens(self, start: int, length: int) -> np.ndarray:
        """Ids ``start`` to ``start + length`` of the part; a view unless they span record batches."""
        step, found = self.width * ROWS_PER_BATCH, []
        while length > 0:
            values = self.reader.get_batch(start // step).column(0).flatten().to_numpy()
            found.append(values[start % step:start % step + length])
            start, length = start + len(found[-1]), length - len(found[-1])
        return found[0] if len(found) == 1 else np.concatenate([np.zeros(0, np.uint16), *found])

    def sequence(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one equal-length sequence."""
        batch, at = self.reader.get_batch(row // ROWS_PER_BATCH), row % ROWS_PER_BATCH
        return batch.column(0)[at].values.to_numpy(), batch.column(1)[at].values.to_numpy(zero_copy_only=False)


def write_tokens(docs: DataFrame, folder: str, end_id: int = TEXT_END, width: int = SEQUENCE,
                 tokenizer_folder: str | None = None) -> DataFrame:
    """Write all texts' ids in ascending ``doc_id`` order; one row per file with its place in that order.

    ``folder`` is a URI that every executor can reach.  A null text counts as
    empty (its end id alone), a null ``doc_id`` comes first, repeated rows are
    all written, and an empty table gives no file.
    """
    definition = tokenizer_json(tokenizer_folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        if done := write_part(batches, folder, definition, end_id, width):
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId()} | done])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = materialize(ordered.mapInArrow(write, FILES), "token-files")
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")  # one row per file
    return files.withColumn("start", before)


def read_documents(files: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """One row per document read back from its file: doc_id, start, n_tokens and ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            part = TokenFile(folder, file["name"])
            for k in range(part.docs.num_record_batches):
                docs = part.docs.get_batch(k)
                places = zip(docs.column(1).to_pylist(), docs.column(2).to_pylist())
                crc = [zlib.crc32(part.tokens(*place).astype("<u4")) for place in places]
                start = docs.column(1).to_numpy() + file["start"]
                yield pa.RecordBatch.from_arrays([docs.column(0), pa.array(start), docs.column(2),
                                                  pa.array(crc, pa.int64())],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # As many tasks as files: their list is so short that it would otherwise end up in one.
    return files.repartition(files.count() or 1, "name").mapInArrow(
        read, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def file_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system; one without a scheme lies where Spark itself writes it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return full.replace("file:/", "file:///", 1) if re.match("file:/(?!/)", full) else full


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list every document as the files hold it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = file_uri(spark, scratch_path(spark, "tokens"))
    return read_documents(write_tokens(docs, folder), folder, docs.schema["doc_id"].dataType.simpleString())
