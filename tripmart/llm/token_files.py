"""Token ids of documents in seekable Zstandard files.

A file is a sequence of independent Zstandard frames followed by two skippable frames, so any
Zstandard tool can decompress it to the plain ids (unsigned 32-bit, little-endian):

* data frames, each holding the ids of one or more whole documents,
* the document index: a skippable frame with the number of documents, their ids, their token
  counts and the frame each lies in, compressed,
* the seek table of the public Zstandard seekable format: sizes and an XXH64 checksum per frame.

A reader opens a file at its end, finds the frames that hold the documents it wants and
decompresses only those.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripmart.llm.batches import by_size, split_words
from tripmart.llm.storage import storage

_SEEK_TABLE_FRAME = 0x184D2A5E  # frame magic of the seek table in the seekable format
_SEEK_TABLE_END = 0x8F92EAB1  # last four bytes of a seekable file
_INDEX_FRAME = 0x184D2A50  # first of the frame magics left to applications
_CHECKSUMS = 0x80  # descriptor bit: every entry has a checksum
_FRAME_BYTES = 1 << 20
_WORDS_REMEMBERED = 600_000
_WORDS_AT_ONCE = 200
_BYTES_AT_ONCE = 6 << 20


class Encoder:
    """Token ids of many texts at once.

    Each distinct word of the texts is tokenized once, and the first words met, which are mostly
    the frequent ones, are remembered. That is exact for tokenizers that drop
    white space, ignore case and never join punctuation to the letters or digits before it, as
    word-level BPE vocabularies do.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._known = pa.array(["", ".", ","])
        self._ids, self._sizes = self._tokenize(self._known)

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in one array, and how many each has."""
        ids, sizes = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for at in range(0, len(words), _WORDS_AT_ONCE):
            some = words.slice(at, _WORDS_AT_ONCE).to_pylist()
            # one text of several words takes less time than a text for each
            coded = self._tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids.append(np.array(coded.ids, "<u4"))
            starts = np.fromiter((start for start, _ in coded.offsets), np.int64, len(ids[-1]))
            ends = np.cumsum([len(word) + 1 for word in some])
            sizes.append(np.bincount(np.searchsorted(ends, starts, "right"), minlength=len(some)))
        return np.concatenate(ids), np.concatenate(sizes)

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_tokenize`, but looks up the words remembered."""
        folded = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
        ends = pc.match_substring_regex(folded, "[0-9A-Za-z][.,]$")
        stems = pc.if_else(ends, pc.utf8_slice_codeunits(folded, 0, -1), folded).dictionary_encode()
        marks = pc.if_else(ends, pc.if_else(pc.ends_with(folded, "."), 1, 2), 0)  # places in _known
        place = pc.index_in(stems.dictionary, value_set=self._known)
        new = stems.dictionary.filter(pc.is_null(place))
        new_ids, new_sizes = self._tokenize(new)
        ids, sizes = np.concatenate([self._ids, new_ids]), np.concatenate([self._sizes, new_sizes])
        places = pc.fill_null(place, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        places[places < 0] = np.arange(len(self._sizes), len(sizes))
        if len(self._known) < _WORDS_REMEMBERED:
            self._known = pa.concat_arrays([self._known, new])[:_WORDS_REMEMBERED]
            self._sizes = sizes[:_WORDS_REMEMBERED]
            self._ids = ids[: self._sizes.sum()]
        parts = np.stack([places[stems.indices.to_numpy()], marks.to_numpy()], axis=1)
        return _pick(ids, sizes, parts.ravel()), sizes[parts].sum(axis=1)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, ``end_id`` after each text, and ids per text."""
        words, n_words = split_words(texts)
        coded = words.dictionary_encode()
        which = coded.indices.to_numpy()
        ids, sizes = self._word_ids(coded.dictionary.cast(pa.string()))
        ends = np.concatenate([[0], np.cumsum(sizes[which])])[np.cumsum(n_words)]
        return np.insert(_pick(ids, sizes, which), ends, end_id), np.diff(ends, prepend=0) + 1


def _pick(ids: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The ids of the words numbered ``which``; ``ids`` holds those of all words, ``sizes`` how many each has."""
    starts, counts = (np.cumsum(sizes) - sizes)[which], sizes[which]
    before = np.cumsum(counts) - counts
    return ids[np.repeat(starts - before, counts) + np.arange(counts.sum())]


@functools.cache
def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder per Python process, so that a worker's later tasks know its words.

    Spark runs a task on every core, so the tokenizer gets no threads of its own: they would
    compete with the other tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(tokenizer_json)


class FrameWriter:
    """Writes documents to one file in the order given."""

    def __init__(self, sink, level: int = 3):
        self._sink = sink
        self._compress = zstandard.ZstdCompressor(level=level).compress
        self._frames: list[tuple[int, int, int]] = []
        self._pending: list[np.ndarray] = []
        self._pending_bytes = 0
        self._documents: list[tuple[int, int, int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self._documents.append((doc_id, len(ids), len(self._frames)))
        self._pending.append(ids)
        self._pending_bytes += ids.nbytes
        if self._pending_bytes >= _FRAME_BYTES:
            self._flush()

    def _flush(self) -> None:
        if self._pending:
            data = np.concatenate(self._pending).astype("<u4").tobytes()
            packed = self._compress(data)
            self._sink.write(packed)
            checksum = xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
            self._frames.append((len(packed), len(data), checksum))
            self._pending, self._pending_bytes = [], 0

    def close(self) -> None:
        self._flush()
        index = self._compress(np.array(self._documents, dtype="<i8").tobytes())
        self._sink.write(struct.pack("<II", _INDEX_FRAME, len(index)) + index)
        entries = [*self._frames, (len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)]
        table = b"".join(struct.pack("<III", *e) for e in entries)
        table += struct.pack("<IBI", len(entries), _CHECKSUMS, _SEEK_TABLE_END)
        self._sink.write(struct.pack("<II", _SEEK_TABLE_FRAME, len(table)) + table)


class FrameReader:
    """Reads chosen documents of one file; ``source`` is a seekable binary file."""

    def __init__(self, source):
        self._source = source
        source.seek(0, 2)
        size = source.tell()
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != _SEEK_TABLE_END:
            raise ValueError("the file does not end in a seek table")
        source.seek(size - 9 - 12 * count)
        self._frames = np.frombuffer(source.read(12 * count), dtype="<u4").reshape(-1, 3)
        self._starts = np.concatenate([[0], np.cumsum(self._frames[:, 0], dtype=np.int64)])
        source.seek(int(self._starts[count - 1]) + 8)
        packed = source.read(int(self._frames[-1, 0]) - 8)
        index = zstandard.ZstdDecompressor().decompress(packed)
        #: a row for each document: its id, its number of token ids, its frame
        self.documents = np.frombuffer(index, dtype="<i8").reshape(-1, 3)

    def frame(self, number: int) -> np.ndarray:
        """The ids of one frame, after checking them against its checksum."""
        self._source.seek(int(self._starts[number]))
        packed = self._source.read(int(self._frames[number, 0]))
        data = zstandard.ZstdDecompressor().decompress(packed)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self._frames[number, 2]:
            raise ValueError(f"frame {number} does not match its checksum")
        return np.frombuffer(data, dtype="<u4")

    def read(self, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
        """Place in the file, document id and token ids; of all documents, or of those whose
        ids are in ``wanted``, for which only their frames are decompressed."""
        ids, sizes, frames = self.documents.T
        starts = np.cumsum(sizes) - sizes
        chosen = np.arange(len(ids)) if wanted is None else np.flatnonzero(np.isin(ids, wanted))
        current, data, first = -1, None, 0
        for i in chosen:
            if frames[i] != current:
                current = frames[i]
                data, first = self.frame(current), starts[np.searchsorted(frames, current)]
            at = starts[i] - first
            yield int(starts[i]), int(ids[i]), data[at : at + sizes[i]]


_WRITTEN = StructType(
    [
        StructField("part", LongType()),
        StructField("file", StringType()),
        StructField("n_ids", LongType()),
    ]
)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 2) -> None:
    """Encode the whole text of every document and write the ids under ``folder``.

    ``docs`` has ``doc_id`` and ``text`` (NULL counts as empty); other columns are ignored.
    ``tokenizer_json`` is the content of a tokenizer file (see :class:`Encoder`); ``end_id`` is
    appended to each document. Documents are written in ascending ``doc_id`` order across files;
    repeated rows are written as often as they occur. An empty table gives an empty file list.

    Each task writes one file of its own under a new name and reports it. The list of files,
    stored as the Parquet table ``files`` once every task has finished, decides what belongs to
    the result, so repeated or failed attempts leave no trace in it. ``folder`` is a path or URI
    that executors can write to, such as a shared mount, HDFS or an object store.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sink, writer, total, part = _encoder(tokenizer_json), None, None, 0, 0
        store, root = storage(folder)
        name = f"ids-{uuid.uuid4().hex}.zst"
        for batch in batches:
            for rows in by_size(batch, "text", _BYTES_AT_ONCE):
                if writer is None:
                    part = rows["part"][0].as_py()
                    store.create_dir(root, recursive=True)
                    sink = store.open_output_stream(f"{root}/{name}", compression=None)
                    writer = FrameWriter(sink)
                flat, counts = encoder.encode(rows["text"], end_id)
                ends = np.cumsum(counts)
                for doc_id, size, end in zip(rows["doc_id"].to_pylist(), counts, ends, strict=True):
                    writer.add(doc_id, flat[end - size : end])
                total += len(flat)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_ids": [total]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id")
    written = (
        ordered.sortWithinPartitions("doc_id")
        .withColumn("part", F.spark_partition_id().cast("long"))
        .mapInArrow(write, _WRITTEN)
    )
    written.write.parquet(f"{folder}/files")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: list[int] | None = None
) -> DataFrame:
    """The documents stored under ``folder``: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the token ids of all documents before this one, and ``ids`` holds its own
    as little-endian unsigned 32-bit integers. With ``doc_ids`` only the frames that hold those
    documents are decompressed.
    """
    files = spark.read.parquet(f"{folder}/files")
    # one row per file, so this running sum is over a short list
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    located = files.withColumn("first", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    wanted = None if doc_ids is None else np.array(doc_ids, dtype=np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        for batch in batches:
            for name, first in zip(*(batch[c].to_pylist() for c in ("file", "first")), strict=True):
                with store.open_input_file(f"{root}/{name}") as source:
                    rows, held = [], 0
                    for start, doc_id, ids in FrameReader(source).read(wanted):
                        rows.append((doc_id, first + start, ids.tobytes()))
                        held += ids.nbytes
                        if held >= 8 << 20:
                            yield _token_rows(rows)
                            rows, held = [], 0
                    yield _token_rows(rows)

    # a number of its own keeps Spark from merging these tiny partitions into one task
    spread = located.select("file", "first").repartition(max(files.count(), 1))
    return spread.mapInArrow(
        read, "doc_id long, start long, ids binary"
    )


def _token_rows(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
        ["doc_id", "start", "ids"],
    )


def token_digests(tokens: DataFrame) -> DataFrame:
    """Length and CRC-32 of each document's stored ids, from :func:`read_token_files`."""
    return tokens.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
