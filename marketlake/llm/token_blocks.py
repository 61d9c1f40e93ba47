"""Token ids of a corpus, bit-packed in Parquet blocks that numpy unpacks.

Documents are dealt by ranges of doc_id, so shards (one per task) and the blocks in them follow
each other in ascending doc_id. A block is one row: the ids of whole consecutive documents, each
id in the fewest bits that hold the vocabulary, little-endian, with the offset at which every
document ends. A document can thus be read alone, and a block unpacks in a few numpy calls.

| column | meaning |
| --- | --- |
| shard, first_token | the task that wrote the block; ids that this shard holds before it |
| bits | width of an id |
| doc_ids, ends | its documents and the offset in the block behind each one's last id |
| packed | the ids |

A null text counts as empty: its ids are the end id alone. A null doc_id sorts first. Documents
that share a doc_id are ordered by text; equal rows are all written. Other columns are ignored.
An empty table gives no blocks.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.hashing import PIECE, lower_case, mixed, span_hashes
from marketlake.session import scratch_folder

END_ID = 1
BLOCK_TOKENS = 1 << 20
#: Words and signs that an encoder remembers, about 40 bytes each.
KNOWN_UNITS = 1_000_000
BLOCK_DDL = (
    "shard int, first_token bigint, bits int, n_tokens bigint, doc_ids array<bigint>, ends array<bigint>, packed binary"
)


def drops_case_and_space(tokenizer: Tokenizer) -> bool:
    """Whether a tokenizer lower-cases texts, drops white space and encodes runs of letters, single
    digits and runs of signs one by one."""
    config = json.loads(tokenizer.to_str())
    kinds = {n["type"] for n in (config["normalizer"] or {}).get("normalizers", [])}
    sample = tokenizer.pre_tokenizer.pre_tokenize_str("ab 12,; c\nd") if tokenizer.pre_tokenizer else []
    return kinds == {"NFC", "Replace", "Lowercase"} and [w for w, _ in sample] == ["ab", "1", "2", ",;", "c", "d"]


def _kinds_of_bytes() -> np.ndarray:
    """0 white space, 1 letters, 2 digits, 3 signs, 4 what only the tokenizer itself can split."""
    kinds = np.full(256, 4, np.uint8)
    kinds[33:127] = 3
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    kinds[48:58] = 2
    kinds[65:91] = kinds[97:123] = 1
    kinds[ord("'")] = 4  # for "'s" and the like
    return kinds


KINDS, FOLD = _kinds_of_bytes(), lower_case()
BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64))


def units(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of a text begin and end that a tokenizer of that kind encodes one by one. A run
    between white space that holds a byte of kind 4 is one part."""
    kinds = KINDS[data]
    edges = np.flatnonzero(np.diff(kinds != 0, prepend=False, append=False))
    begins, ends = edges[::2], edges[1::2]
    if not len(begins):
        return begins, ends
    odd = np.maximum.reduceat(kinds, begins) == 4
    inside = np.zeros(len(data) + 1, np.int8)
    inside[begins[odd]], inside[ends[odd]] = 1, -1
    cuts = np.empty(len(data), bool)
    cuts[0], cuts[1:] = True, (kinds[1:] != kinds[:-1]) | (kinds[1:] == 2)
    cuts &= np.cumsum(inside[:-1], dtype=np.int8) == 0
    cuts[begins] = True
    starts = np.flatnonzero(cuts & (kinds != 0))
    ends = np.minimum(np.append(starts[1:], len(data)), ends[np.searchsorted(ends, starts, "right")])
    return starts, ends


class TextEncoder:
    """Encodes texts, and remembers the ids of the words and signs it has met, by 64-bit hashes.

    Texts repeat most of their words, so few reach the tokenizer. That is right for tokenizers that
    drop case and white space; others encode every text as a whole. At most `known_units` are
    remembered; when more come, the half that was used last stays.
    """

    def __init__(self, tokenizer_file: str, known_units: int = KNOWN_UNITS):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.n_ids = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.kind = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        self.by_unit, self.known_units, self.turn = drops_case_and_space(self.tokenizer), known_units, 0
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Sorted hashes, and for each where its ids end in `ids`, how many it has, and when it was last used.
        self.keys, self.ends, self.sizes, self.used = np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3))
        self.ids = np.empty(0, self.kind)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def _ids_of(self, unit: str) -> list[int]:
        if unit.isascii() and unit.isprintable() and "'" not in unit:
            words = [unit.lower()]
        else:
            words = [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(unit))]
        return [token.id for word in words for token in self.tokenizer.model.tokenize(word)]

    def _learn(self, hashes: np.ndarray, new: list[str]) -> None:
        if len(self.keys) and len(self.keys) + len(new) > self.known_units:
            kept = self.used > np.median(self.used)
            sizes, ends = self.sizes[kept], self.ends[kept]
            self.ids = self.ids[np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())]
            self.keys, self.sizes, self.ends, self.used = self.keys[kept], sizes, np.cumsum(sizes), self.used[kept]
        found = [self._ids_of(unit) for unit in new]
        sizes = np.array([len(f) for f in found], np.int64)
        ends, at = len(self.ids) + np.cumsum(sizes), np.searchsorted(self.keys, hashes)
        self.ids = np.concatenate((self.ids, np.array([i for f in found for i in f], self.kind)))
        self.keys, self.ends, self.sizes = (np.insert(x, at, y) for x, y in ((self.keys, hashes), (self.ends, ends), (self.sizes, sizes)))
        self.used = np.insert(self.used, at, self.turn)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, hashes)
        return at, np.append(self.keys, np.uint64(0))[at] == hashes if len(self.keys) else np.zeros(len(at), bool)

    def _encode_together(self, texts: list[str]) -> Iterator[np.ndarray]:
        encoded = [t.encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b"\n".join(encoded), np.uint8)
        starts, ends = units(data)
        hashes = span_hashes(BYTE_HASHES[FOLD[data]], starts, ends)
        self.turn += 1
        hashes, first, unit = np.unique(hashes, return_index=True, return_inverse=True)
        at, known = self._places(hashes)
        if not known.all():
            raw, new = data.tobytes(), first[~known]
            self._learn(hashes[~known], [raw[b:e].decode() for b, e in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            at, known = self._places(hashes)
            if not known.all():  # older ones that had to go just now
                yield from map(self._whole, texts)
                return
        self.used[at] = self.turn
        sizes, last = self.sizes[at][unit], self.ends[at][unit]
        stops = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(last - stops[1:], sizes) + np.arange(stops[-1])]
        borders = np.cumsum([0, *(len(e) + 1 for e in encoded)])
        cuts = stops[np.searchsorted(starts, borders)].tolist()
        yield from (ids[b:e] for b, e in zip(cuts[:-1], cuts[1:], strict=True))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        held, size = [], 0
        for text in texts:
            text = text or ""
            alone = not self.by_unit or len(text) > PIECE or any(mark in text for mark in self.marks)
            if held and (alone or size + len(text) > PIECE):
                yield from self._encode_together(held)
                held, size = [], 0
            if alone:
                yield self._encode_long(text)
            else:
                held.append(text)
                size += len(text)
        if held:
            yield from self._encode_together(held)

    def _encode_long(self, text: str) -> np.ndarray:
        if not self.by_unit or any(mark in text for mark in self.marks):
            return self._whole(text)
        parts, at = [], 0
        while at < len(text):
            end = at + PIECE if at + PIECE < len(text) else len(text)
            if end < len(text):  # after the last space, or else before the next
                end = text.rfind(" ", at, end) + 1 or text.find(" ", end)
                end = end if end > 0 else len(text)
            parts += self._encode_together([text[at:end]])
            at = end
        return np.concatenate(parts)

    def encode(self, text: str | None) -> np.ndarray:
        return next(self.encode_all([text]))


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per Python worker and file, kept from task to task."""
    return TextEncoder(tokenizer_file)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits, `bits` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    places = np.arange(bits, dtype=np.uint32)
    return np.packbits((ids.astype(np.uint32)[:, None] >> places & 1).astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """The ids from `start` to before `end`, without touching the rest."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}")[start:end].astype("<u4")
    first, last = start * bits // 8, -(-end * bits // 8)
    each = np.unpackbits(np.frombuffer(packed, np.uint8)[first:last], bitorder="little")
    each = each[start * bits - first * 8 :][: (end - start) * bits].reshape(-1, bits)
    return (each.astype("<u4") << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype="<u4")


def _pack_documents(tokenizer_file: str, end_id: int, block_tokens: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        bits = max(1, (max(encode.n_ids - 1, end_id)).bit_length())
        shard, written = TaskContext.get().partitionId(), 0
        docs: list[int | None] = []
        parts: list[np.ndarray] = []
        size, end = 0, np.array([end_id])

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(p) for p in parts])[1::2]
            row = [shard, written, bits, size, docs, ends, pack(np.concatenate(parts), bits)]
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["shard", "first_token", "bits", "n_tokens", "doc_ids", "ends", "packed"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

        for batch in batches:
            texts = (text.as_py() for text in batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode.encode_all(texts), strict=True):
                docs.append(doc_id)
                parts += [ids, end]
                size += len(ids) + 1
                if size >= block_tokens:
                    yield block()
                    written, size, docs, parts = written + size, 0, [], []
        if docs:
            yield block()

    return blocks


def write_token_blocks(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Encodes every text, appends `end_id` and writes the blocks to the new folder `path`."""
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_pack_documents(tokenizer_file, end_id, block_tokens), BLOCK_DDL).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of written blocks: doc_id, `start` (ids of all documents before it),
    `n_tokens` and `ids`."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                begins = [0, *row["ends"][:-1]]
                for lo in range(0, len(begins), 256):
                    part = list(zip(row["doc_ids"], begins, row["ends"], strict=True))[lo : lo + 256]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([d for d, _, _ in part], pa.int64()),
                            pa.array([row["start"] + b for _, b, _ in part], pa.int64()),
                            pa.array([e - b for _, b, e in part], pa.int64()),
                            pa.array([unpack(row["packed"], row["bits"], b, e) for _, b, e in part], pa.list_(pa.int64())),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    return _with_starts(spark, path).mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids array<bigint>")


def _with_starts(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with `start`: the ids of all blocks before. Shards are as few as writing tasks."""
    blocks = spark.read.schema(BLOCK_DDL).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    starts = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    return blocks.join(F.broadcast(starts), "shard").withColumn("start", F.col("shard_start") + F.col("first_token"))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of written blocks, with the unsigned CRC-32 of its ids as
    little-endian 32-bit integers in place of the ids."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["bits"], 0, row["n_tokens"])
                ends = np.array(row["ends"], np.int64)
                begins = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(ids[b:e].tobytes()) for b, e in zip(begins.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + begins), pa.array(ends - begins), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return _with_starts(spark, path).mapInArrow(digests, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def written_digests(docs: DataFrame) -> DataFrame:
    """Writes the blocks of `docs` to a new folder of the shared checkpoint folder and reads them back."""
    path = scratch_folder(docs.sparkSession, "token-blocks")
    write_token_blocks(docs, path, default_tokenizer_file())
    return token_digests(docs.sparkSession, path)


def run_token_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in the packed corpus, with their checksum."""
    return written_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
