"""Token ids of a corpus as flat binary files that a training job maps into memory.

A folder of token files holds, for every shard,

  <shard>.ids      the token ids as unsigned integers of 16 or 32 bits, document by document
  <shard>.offsets  64-bit places of the documents in it, and of its end
  <shard>.names    the documents' ids, an Arrow file with one column

and `shards.json`, written last, which lists the shards in order with their document and
token counts.  The tokens before a shard are the sum of the counts before it, so shards are
written side by side and never touched again.  All integers are little-endian.

Every attempt of a task writes files of its own, and only those of the attempt that
counted are listed.  The folder may be in any store that pyarrow.fs can open.
"""

import json
import re
from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm.unit_encoder import UnitEncoder, tokenizer_units
from cinelake.llm.words import text_runs
from cinelake.sources.scratch import shuffle_partitions

LIST = "shards.json"
# Tokens that a task reads at once, whole documents at least.
READ_TOKENS = 1 << 21


@lru_cache(maxsize=1)
def _encoder(definition: str) -> UnitEncoder:
    return tokenizer_units(definition)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def _mapped(folder: str, name: str, dtype: str | None = None):
    """A file's content: mapped into memory where the store is a file system, else read."""
    store, path = _store(folder)
    path = f"{path}/{name}"
    source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
    return np.frombuffer(source.read_buffer(), dtype) if dtype else source


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> None:
    """Write the ids of every text of `docs` (doc_id, text), in ascending order of doc_id, to `folder`.

    `end_id` follows each document, so a null or empty text has that one id.  Documents
    without doc_id come first, and those that share one are ordered by a hash of the text.
    Repeated rows are written as often as they are there; other columns are not read.  An
    empty table gives a folder without shards.  `tokenizer_file` is a tokenizers JSON file,
    read on the driver.  `folder` must not hold token files yet.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    store, path = _store(folder)
    if store.get_file_info(f"{path}/{LIST}").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} already holds token files")
    store.create_dir(path, recursive=True)
    width = 2 if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        name = f"{context.partitionId():06d}-{context.taskAttemptId()}"
        store, path = _store(folder)
        documents = tokens = 0
        with ExitStack() as files:
            for batch in batches:
                if not batch.num_rows:
                    continue
                names = batch.select(["doc_id"])
                if not documents:
                    ids, offsets, named = (
                        files.enter_context(store.open_output_stream(f"{path}/{name}.{kind}"))
                        for kind in ("ids", "offsets", "names")
                    )
                    named = files.enter_context(pa.ipc.new_file(named, names.schema))
                named.write_batch(names)
                for _, run in text_runs(batch["text"]):
                    found, counts, _ = _encoder(definition)(run)
                    ends = np.cumsum(counts + 1)
                    ids.write(np.insert(found, np.cumsum(counts), end_id).astype(f"<u{width}").tobytes())
                    offsets.write((tokens + ends - counts - 1).astype("<i8").tobytes())
                    tokens += int(ends[-1])
                documents += batch.num_rows
            if documents:
                offsets.write(np.array([tokens], "<i8").tobytes())
        if documents:
            row = {"partition": [context.partitionId()], "name": [name], "documents": [documents], "tokens": [tokens]}
            yield pa.RecordBatch.from_pydict(row)

    # Rows that are repeated as a whole are told apart by their place in the input, so that they spread too.
    order = [F.col("doc_id"), F.xxhash64("text"), F.monotonically_increasing_id()]
    sorted_docs = docs.select("doc_id", "text").repartitionByRange(shuffle_partitions(docs.sparkSession), *order)
    written = sorted_docs.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(
        write, "partition long, name string, documents long, tokens long"
    )
    shards = [r.asDict() for r in sorted(written.collect())]
    with store.open_output_stream(f"{path}/{LIST}") as f:
        f.write(json.dumps({"id_bytes": width, "end_id": end_id, "shards": shards}).encode())


class TokenFiles:
    """Random access to the documents of a folder of token files, by their place in the order."""

    def __init__(self, folder: str):
        self.folder = folder
        with _mapped(folder, LIST) as f:
            listed = json.loads(f.read())
        self.id_bytes, self.shards = listed["id_bytes"], listed["shards"]
        self.first_document, self.first_token = (
            np.cumsum([0] + [s[c] for s in self.shards], dtype=np.int64) for c in ("documents", "tokens")
        )

    def __len__(self) -> int:
        return int(self.first_document[-1])

    def shard(self, i: int) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """(names, offsets, ids) of one shard."""
        name = self.shards[i]["name"]
        names = pa.ipc.open_file(_mapped(self.folder, f"{name}.names")).read_all()
        return names, _mapped(self.folder, f"{name}.offsets", "<i8"), _mapped(self.folder, f"{name}.ids", f"<u{self.id_bytes}")

    def __getitem__(self, document: int) -> np.ndarray:
        """The ids of one document."""
        if not 0 <= document < len(self):
            raise IndexError(document)
        i = int(np.searchsorted(self.first_document, document, "right")) - 1
        _, offsets, ids = self.shard(i)
        at = document - int(self.first_document[i])
        return ids[offsets[at] : offsets[at + 1]]


def read_token_files(spark: SparkSession, folder: str, doc_id_type: str = "long") -> DataFrame:
    """doc_id, start and ids of every document of a folder of token files.

    `start` is the number of tokens before the document, and `ids` its ids as unsigned
    integers of 32 bits in one binary value.  Every shard is one task.
    """
    files = TokenFiles(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i in (i for batch in batches for i in batch["id"].to_pylist()):
            names, offsets, ids = files.shard(i)
            low = 0
            while low < len(names):
                high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + READ_TOKENS)) - 1)
                at = offsets[low : high + 1]
                data = pa.py_buffer(ids[at[0] : at[-1]].astype("<u4"))
                binary = pa.Array.from_buffers(
                    pa.large_binary(), len(at) - 1, [None, pa.py_buffer((at - at[0]) * 4), data]
                ).cast(pa.binary())
                columns = [names["doc_id"].slice(low, high - low).combine_chunks(), pa.array(at[:-1] + files.first_token[i]), binary]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])
                low = high

    shards = spark.range(0, len(files.shards), 1, max(len(files.shards), 1))
    return shards.mapInArrow(read, f"doc_id {doc_id_type}, start long, ids binary")
