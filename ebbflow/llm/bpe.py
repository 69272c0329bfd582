"""Byte-level BPE over a whole corpus, encoding each distinct word once.

Tasks split texts into words and keep, for a block of documents, the distinct
words and the number of the word at every position. The blocks' words are
shuffled by word, in packets, so that each is encoded once for the whole corpus.
The ids go back to the blocks, where the positions put the documents together
again. What travels is compressed: a number for each word of a text, and the
distinct words of each block.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the rank files expect a text to be split.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"""
           r"""| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The same for Python, whose own \s also holds the separators U+001C to U+001F.
_SPLIT = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}")
                       .replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))
#: Characters of text in a block.
BLOCK = 8_000_000
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 500_000
#: Documents decoded at a time.
ROWS = 500


def read_ranks(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> bytes:
    """Content of a rank file: a base64 token and its id on each line."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(1)
def _tokens(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines())}


@lru_cache(1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_tokens(ranks),
                             special_tokens={})


def _joined(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
            at: np.ndarray) -> np.ndarray:
    """The runs of ``values`` numbered ``at``, one after the other."""
    sizes = sizes[at]
    # In place and in 32 bits: this is the largest array that a task holds.
    index = np.repeat((starts[at] - np.cumsum(sizes) + sizes).astype(np.int32), sizes)
    index += np.arange(len(index), dtype=np.int32)
    return values[index]


class _Numbers(dict):
    """Numbers words from 0 as they are first met."""

    def __missing__(self, word: str) -> int:
        self[word] = len(self)
        return self[word]


def _packed(*columns: pa.Array) -> bytes:
    """Arrays of any lengths as compressed bytes."""
    batch = pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
        list(map(str, range(len(columns)))))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema,
                           options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(content: bytes) -> list[pa.Array]:
    return [c.values for c in pa.ipc.open_stream(content).read_next_batch().columns]


def _block(docs: list[int | None], ends: list[int], places: list[np.ndarray],
           words: _Numbers) -> pa.RecordBatch:
    """One block as a row, under a hash of its content.

    Words are numbered anew by frequency, and the numbers' bytes stored apart,
    low ones first: the high ones are nearly all zero and compress well.
    """
    every = np.concatenate(places)
    order = np.argsort(-np.bincount(every, minlength=len(words)), kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    octets = rank[every].view(np.uint8).reshape(-1, 4)
    content = _packed(pa.array(docs, pa.int64()), pa.array(ends, pa.int64()),
                      pa.array(list(words), pa.string()).take(pa.array(order)),
                      *(pa.array(np.ascontiguousarray(octets[:, i])) for i in range(4)))
    key = np.array([xxhash.xxh64_intdigest(content)], np.uint64).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array([content], pa.binary())],
                                      ["block", "content"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs, ends, places, words, size, total = [], [], [], _Numbers(), 0, 0
    for batch in batches:
        for doc, value in zip(*batch.columns):
            text = value.as_py() or ""
            found = _SPLIT.findall(text)
            places.append(np.fromiter(map(words.__getitem__, found), np.int32, len(found)))
            total += len(found)
            docs.append(doc.as_py())
            ends.append(total)
            size += len(text)
            if size > BLOCK:
                yield _block(docs, ends, places, words)
                docs, ends, places, words, size, total = [], [], [], _Numbers(), 0, 0
    if docs:
        yield _block(docs, ends, places, words)


def _by_packet(words: list[str], packets: int) -> list[np.ndarray]:
    """Numbers of the words that go into each packet, by a hash of the word."""
    packet = np.array([crc32(w.encode()) % packets for w in words], np.int64)
    order = np.argsort(packet, kind="stable")
    return np.split(order, np.searchsorted(packet[order], np.arange(1, packets)))


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text of every row.

    Null and empty texts have no ids. Rows may repeat or lack an id, and come
    back as often; other columns are ignored. Special tokens have no meaning
    here: their strings are ordinary text.

    A block that a restarted task builds anew in another order has another
    key, finds none of its words encoded, and encodes them itself.
    """
    packets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content in zip(*batch.columns):
                words = _unpacked(content.as_py())[2]
                rows = [(i, _packed(words.take(pa.array(at)))) for i, at in
                        enumerate(_by_packet(words.to_pylist(), packets)) if len(at)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(rows), pa.int64()),
                     pa.array([i for i, _ in rows], pa.int32()),
                     pa.array([c for _, c in rows], pa.binary())], ["of_block", "packet", "words"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known = _encoding(ranks), {}
        for batch in batches:
            out = []
            for content in batch.column(2):
                if len(known) > REMEMBERED:
                    known = {}
                words = _unpacked(content.as_py())[0].to_pylist()
                for word in words:
                    if word not in known:
                        known[word] = encoding.encode_ordinary(word)
                ids = [known[w] for w in words]
                out.append(_packed(pa.array([len(i) for i in ids], pa.int32()),
                                   pa.array([i for own in ids for i in own], pa.int32())))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(out, pa.binary())],
                                             ["of_block", "packet", "ids"])

    def reassemble(blocks: pa.Table, encoded: pa.Table) -> pa.Table:
        out = [pa.table({"doc_id": pa.array([], pa.int64()),
                         "ids": pa.array([], pa.list_(pa.int32()))})]
        sent = dict(zip(encoded.column("packet").to_pylist(), encoded.column("ids").to_pylist()))
        for content in blocks.column("content").to_pylist():
            owners, ends, words, *octets = _unpacked(content)
            words, sizes = words.to_pylist(), np.zeros(len(words), np.int64)
            parts, order = [], []
            for packet, at in enumerate(_by_packet(words, packets)):
                if packet in sent:
                    counts, ids = (c.to_numpy() for c in _unpacked(sent[packet]))
                else:
                    found = [_encoding(ranks).encode_ordinary(words[i]) for i in at]
                    counts = np.array([len(i) for i in found], np.int64)
                    ids = np.array([i for own in found for i in own], np.int32)
                sizes[at] = counts
                parts.append(ids)
                order.append(at)
            order = np.concatenate(order)
            starts = np.empty_like(sizes)
            starts[order] = np.cumsum(sizes[order]) - sizes[order]
            places = np.stack([o.to_numpy() for o in octets], axis=1).view(np.int32).ravel()
            offsets = np.concatenate([[0], np.cumsum(sizes[places])])[
                np.concatenate([[0], ends.to_numpy()])]
            out.append(pa.table({"doc_id": owners, "ids": pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()),
                pa.array(_joined(np.concatenate(parts), starts, sizes, places), pa.int32()))}))
        pa.default_memory_pool().release_unused()  # else each block adds to what workers hold
        return pa.concat_tables(out)

    blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _blocks, "block long, content binary").repartition("block")
    encoded = (blocks.mapInArrow(send_words, "of_block long, packet int, words binary")
               .repartition("packet")
               .mapInArrow(encode_words, "of_block long, packet int, ids binary"))
    return blocks.groupBy("block").cogroup(encoded.groupBy("of_block")).applyInArrow(
        reassemble, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of each row stand for.

    Joins the ids with the table of token bytes, which every task holds: it is
    as long as the vocabulary, whatever the corpus. Null ids decode to null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted(_tokens(ranks).items(), key=lambda t: t[1])
        sizes = np.zeros(tokens[-1][1] + 1, np.int64)
        sizes[[i for _, i in tokens]] = [len(t) for t, _ in tokens]
        values = np.frombuffer(b"".join(t for t, _ in tokens), np.uint8)
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, len(batch), ROWS)):
                found = [_joined(values, starts, sizes, ids.values.to_numpy()).tobytes()
                         if ids.is_valid else None for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())],
                                                 [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit(b"")).schema)
