"""Binary storage for a tokenized corpus, with random access to every token.

A corpus directory contains `files/*.dac` and a Parquet `manifest` with each file's name, id range and starting
token offset. Each file is a sequence of little-endian 64-bit words: the magic number, document count, document
ids, id validity flags, token offsets, and the tokens stored as a directly addressable code.

Tasks write to unique file names, and a file is committed only once the manifest lists it. A failed or speculative
task therefore leaves at most an orphan file, and a directory without a manifest is not a valid corpus.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.llm.addressable_codes import WORD_DTYPE, AddressableCode, encode
from vigilake.llm.batches import gathered, lengths_to_offsets, sliced, iter_batch_ranges
from vigilake.llm.columns import sanitize_text
from vigilake.llm.joins import replicated_join
from vigilake.llm.pieces import TEXT_BYTES_AT_ONCE, BroadcastTokenizer
from vigilake.operators.ordered import with_preceding_aggregates
from vigilake.sources.file_listing import resolve_arrow_location
from vigilake.sources.storage import commit_staged_folders
from vigilake.sources.workspace import materialize

MAGIC = b"VGLKDAC1"
TOKENS_PER_FILE = 2**23
TOKENS_PER_READ = 2**19
TOKENS_PER_READ_TASK = 2**27
FILE_METADATA_SCHEMA = "file string, part long, sequence long, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"


class TokenFile:
    """Reader for an open token file. `tokens[n]` and `tokens.read(start, stop)` fetch only the words they need."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        if source.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("This is not a token file")
        self.n_docs = int(self._words(0, 1, 2)[0])
        self.tokens = AddressableCode(partial(self._words, 3 * self.n_docs + 3))

    def _words(self, base_offset: int, start: int, stop: int) -> np.ndarray:
        buffer = self._source.read_at(
            WORD_DTYPE.itemsize * (stop - start),
            WORD_DTYPE.itemsize * (base_offset + start),
        )
        return np.frombuffer(buffer, WORD_DTYPE, stop - start)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the file's document ids and their token offsets."""
        doc_index = self._words(2, 0, 3 * self.n_docs + 1).view("<i8")
        doc_ids, has_id, offsets = np.split(doc_index, [self.n_docs, 2 * self.n_docs])
        return pa.array(doc_ids, mask=has_id == 0), offsets


@contextmanager
def open_token_file(location: str) -> Iterator[TokenFile]:
    """Open a single token file. Does not require Spark, so it can be used from a data loader."""
    filesystem, path = resolve_arrow_location(location)
    with filesystem.open_input_file(path) as source:
        yield TokenFile(source)


def _write_file(docs: pa.Table, location: str) -> None:
    doc_ids, tokens = docs["doc_id"], docs["tokens"]
    header = [
        [len(docs)],
        doc_ids.fill_null(0),
        doc_ids.is_valid(),
        lengths_to_offsets(pc.list_value_length(tokens).to_numpy()),
    ]
    filesystem, path = resolve_arrow_location(location)
    with filesystem.open_output_stream(path) as sink:
        sink.write(MAGIC)
        sink.write(np.concatenate(header, dtype="<i8"))
        sink.write(encode(pc.list_flatten(tokens).to_numpy()))


def _encode_batches(
    tokenizer: BroadcastTokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text", TEXT_BYTES_AT_ONCE):
        token_ids, offsets = tokenizer.encoder().encode(batch["text"])
        tokens_with_eos = pa.LargeListArray.from_arrays(
            offsets + np.arange(len(offsets)), np.insert(token_ids, offsets[1:], end_id)
        )
        # Copy the document ids so that the buffer they share with the batch's texts can be freed.
        yield pa.record_batch(
            {"doc_id": pa.concat_arrays([batch["doc_id"]]), "tokens": tokens_with_eos}
        )


def _write_files(
    tokenizer: BroadcastTokenizer,
    end_id: int,
    folder: str,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for file_index, docs in enumerate(
        gathered(_encode_batches(tokenizer, end_id, batches), 4 * tokens_per_file)
    ):
        file_name = f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.dac"
        _write_file(docs, f"{folder}/{file_name}")
        metadata = {
            "part": partition_id,
            "sequence": file_index,
            "first_doc_id": docs["doc_id"][0].as_py(),
            "last_doc_id": docs["doc_id"][-1].as_py(),
            "n_docs": len(docs),
            "n_tokens": len(pc.list_flatten(docs["tokens"])),
        }
        yield pa.record_batch(
            {"file": [file_name]}
            | {key: pa.array([value], pa.int64()) for key, value in metadata.items()}
        )


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the token ids to a new location in `doc_id` order.

    Null or empty text produces only `end_id`. Null ids sort first, and rows with duplicate ids are all written,
    ordered by text. A document is never split across files, regardless of length. Other columns are ignored, and
    empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    root = commit_staged_folders(spark, location)
    if (root / "manifest").exists():
        raise FileExistsError(f"There is a corpus at {location} already")
    (root / "files").make_folder()
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)

    sorted_docs = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id"
    )
    sorted_docs = sorted_docs.sortWithinPartitions("doc_id", "text").withColumn(
        "text", sanitize_text("text")
    )
    write_partition = partial(
        _write_files, tokenizer, end_id, (root / "files").qualified(), tokens_per_file
    )
    file_metadata = materialize(
        sorted_docs.mapInArrow(write_partition, FILE_METADATA_SCHEMA)
    )
    manifest = with_preceding_aggregates(
        file_metadata, [], ["part", "sequence"], sums={"first_token": "n_tokens"}
    )
    manifest.drop("part", "sequence").write.parquet(f"{location}/manifest")


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per file: `file`, `first_doc_id`, `last_doc_id`, `n_docs`, `n_tokens` and `first_token`."""
    commit_staged_folders(spark, f"{location}/manifest").require()
    return spark.read.parquet(f"{location}/manifest")


def _read_file(location: str, first_token: int) -> Iterator[pa.RecordBatch]:
    with open_token_file(location) as file:
        doc_ids, all_offsets = file.documents()
        for start, stop in iter_batch_ranges(all_offsets, TOKENS_PER_READ):
            offsets = all_offsets[start : stop + 1]
            token_ids = file.tokens.read(int(offsets[0]), int(offsets[-1])).astype(
                "<u4", copy=False
            )
            buffers = [
                None,
                pa.py_buffer((4 * (offsets - offsets[0])).astype(np.int32)),
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": first_token + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), stop - start, buffers),
                }
            )


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            yield from _read_file(f"{folder}/{entry['file']}", entry["first_token"])


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (corpus token offset), `n_tokens` and `ids` (little-endian uint32)."""
    manifest = read_manifest(spark, location)
    total_tokens = manifest.agg(F.sum("n_tokens")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_tokens / TOKENS_PER_READ_TASK),
    )
    read_partition = partial(
        _read_files, commit_staged_folders(spark, f"{location}/files").qualified()
    )
    files = manifest.select("file", "first_token").repartition(n_partitions)
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _fetch_tokens(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_ids = []
        for file_name, requests in groupby(batch.to_pylist(), key=itemgetter("file")):
            with open_token_file(f"{folder}/{file_name}") as file:
                token_ids += (file.tokens[request["place"]] for request in requests)
        yield pa.record_batch(
            {"position": batch["position"], "token_id": pa.array(token_ids, pa.int64())}
        )


def lookup_tokens(positions: DataFrame, location: str) -> DataFrame:
    """Return the `token_id` at each distinct zero-based corpus `position`, decoding only the requested tokens.

    Null and out-of-range positions are dropped. Other columns are ignored.
    """
    spark = positions.sparkSession
    files = read_manifest(spark, location).selectExpr(
        "file", "first_token", "first_token + n_tokens - 1 AS last_token"
    )
    # Use buckets of about one file's length to turn the range join between positions and files into an equi-join.
    buckets = F.expr(
        f"sequence(first_token div {TOKENS_PER_FILE}, last_token div {TOKENS_PER_FILE})"
    )
    lookups = positions.select(F.col("position").cast("long")).distinct()
    lookups = lookups.withColumn("stretch", F.expr(f"position div {TOKENS_PER_FILE}"))
    candidates = replicated_join(
        lookups,
        files.withColumn("stretch", F.explode(buckets)),
        "stretch",
        spread_by="position",
    )
    requests = candidates.filter(
        "position BETWEEN first_token AND last_token"
    ).selectExpr("position", "file", "position - first_token AS place")
    fetch = partial(
        _fetch_tokens, commit_staged_folders(spark, f"{location}/files").qualified()
    )
    return requests.orderBy("position").mapInArrow(
        fetch, "position long, token_id long"
    )
