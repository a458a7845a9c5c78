"""Token files: a corpus as flat unsigned integers with 64-bit document offsets.

A corpus is written as numbered shards in ascending document order. Shard n consists of
`{name}.tokens` (all ids of its documents, one after another, as little-endian unsigned integers of
`id_bytes` bytes), `{name}.offsets` (n_docs + 1 signed 64-bit positions into it, counted in ids) and
`{name}.docs` (the documents' 64-bit numbers). A manifest table names the shards; the global position
of a shard's first id is the sum of the shards before it. Shards of failed attempts are in no
manifest, so readers never see them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.staging import written
from tallyframe.llm.tokens import encoder, read_definition
from tallyframe.sources.stages import fresh_path

MANIFEST = "shard int, name string, id_bytes int, n_docs long, n_ids long"
# Stands for a missing document number in `.docs`.
NO_DOCUMENT = -(2**63)
# Ids given to Spark at once when a shard is read.
READ_IDS = 4_000_000


def _storage(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None, id_bytes: int = 2
) -> DataFrame:
    """Encode every document, append `end_id`, and write the shards; returns their manifest.

    `docs` has `doc_id` and `text`; other columns are ignored. Null and empty texts hold only the end
    id. Repeated doc_ids stay separate documents next to each other. An id that does not fit into
    `id_bytes` bytes is an error. An empty table gives an empty manifest.
    """
    folder = folder or fresh_path(docs.sparkSession, "llm/token-files")
    definition = read_definition(tokenizer_path)
    kind = {2: "<u2", 4: "<u4"}[id_bytes]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(definition).encode, np.array([end_id], "<u4").tobytes()
        name, target, counts, numbers = f"shard-{uuid.uuid4().hex}", None, [], []
        for batch in batches:
            if target is None:
                store, root = _storage(folder)
                store.create_dir(root, recursive=True)
                target = store.open_output_stream(f"{root}/{name}.tokens")
            for text in batch["text"]:
                ids = np.frombuffer(encode(text.as_py() or "") + end, "<u4")
                if id_bytes == 2 and ids.max() > 0xFFFF:
                    raise ValueError("an id needs more than two bytes; write with id_bytes=4")
                target.write(ids.astype(kind).tobytes())
                counts.append(len(ids))
            numbers.append(batch["doc_id"].fill_null(NO_DOCUMENT).to_numpy(zero_copy_only=False))
        if target is None:
            return
        target.close()
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype("<i8")
        for kind_of_file, values in (("offsets", offsets), ("docs", np.concatenate(numbers).astype("<i8"))):
            with store.open_output_stream(f"{root}/{name}.{kind_of_file}") as f:
                f.write(values.tobytes())
        yield pa.RecordBatch.from_pydict(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "name": [f"{folder}/{name}"],
                "id_bytes": pa.array([id_bytes], pa.int32()),
                "n_docs": pa.array([len(counts)], pa.int64()),
                "n_ids": pa.array([int(offsets[-1])], pa.int64()),
            }
        )

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    return written(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """The documents of a manifest: doc_id, start (ids of all documents before it), n_tokens and ids
    (binary, little-endian unsigned 32-bit).

    Shards on a local or mounted disk are memory-mapped, others are read as they are stored.
    """
    shards = manifest.count()  # one row for each shard
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("base", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))

    def values(name: str, kind: str) -> np.ndarray:
        from pyarrow import fs

        store, path = _storage(name)
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, kind, "r")
        with store.open_input_file(path) as f:
            return np.frombuffer(f.read(), kind)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            ids = values(shard["name"] + ".tokens", f"<u{shard['id_bytes']}")
            offsets, numbers = values(shard["name"] + ".offsets", "<i8"), values(shard["name"] + ".docs", "<i8")
            at = 0
            while at < len(numbers):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_IDS, "right")) - 1)
                part = ids[offsets[at] : offsets[to]].astype("<u4")
                bounds = (offsets[at : to + 1] - offsets[at]) * 4
                binary = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), to - at, [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(part)]
                )
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(numbers[at:to], mask=numbers[at:to] == NO_DOCUMENT),
                        "start": pa.array(shard["base"] + offsets[at:to]),
                        "n_tokens": pa.array(np.diff(offsets[at : to + 1])),
                        "ids": binary.cast(pa.binary()),
                    }
                )
                at = to

    return placed.repartition(max(shards, 1)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
