"""Token ids of documents in binary shard files with constant-time access by key.

A shard is two files. ``*.ids`` holds the ids of its documents one after another, as
little-endian unsigned integers of 16 or 32 bits, documents in ascending order of key.
``*.index`` is a NumPy archive: the start of each document, and a minimal perfect hash from
the shard's distinct keys to slots that hold a fingerprint, the first document with the key
and the number of such documents. The hash keeps one bit vector for each level: a key's slot
is the rank of its bit at the first level where no other key shares the bit. The folder
``manifest`` lists the shards. Documents without a key come first.
"""

from __future__ import annotations

import functools
import io as streams
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlens.llm.pieces import PieceMemory

_MANIFEST = ("shard int, file string, id_bytes int, n_docs long, n_ids long, n_keyless long, "
             "first_key long, last_key long")
_READ = "key long, start long, n_tokens long, ids binary"
_STEP = 8 << 20     # bytes of ids gathered before they are passed on
_MEMORY = 160_000_000   # bytes of pieces and their ids that each Python worker remembers


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key, different for each seed."""
    x = keys.astype("uint64") + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys, as bit vectors level by level."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        taken = np.cumsum([0, *(int(bits.sum()) for bits in levels)])
        self._rank = [base + np.cumsum(bits) - bits for base, bits in zip(taken, levels)]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = max(8, 2 * len(keys))
            at = (_mix(keys, len(levels)) % np.uint64(size)).astype("int64")
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; for a key that wasn't in the set, any slot or -1."""
        out = np.full(len(keys), -1, "int64")
        open_ = np.arange(len(keys))
        for level, (bits, rank) in enumerate(zip(self.levels, self._rank)):
            at = (_mix(keys[open_], level) % np.uint64(len(bits))).astype("int64")
            hit = bits[at]
            out[open_[hit]] = rank[at[hit]]
            open_ = open_[~hit]
        return out


class Index:
    """The index of one shard."""

    def __init__(self, starts: np.ndarray, hashed: PerfectHash, prints: np.ndarray,
                 first: np.ndarray, count: np.ndarray):
        self.starts, self.hashed = starts, hashed
        self.prints, self.first, self.count = prints, first, count

    @classmethod
    def of(cls, keys: np.ndarray, starts: np.ndarray, n_keyless: int) -> Index:
        """``keys`` are those of the documents that have one, in ascending order."""
        distinct, first, count = np.unique(keys, return_index=True, return_counts=True)
        hashed = PerfectHash.of(distinct)
        by_slot = np.argsort(hashed.slots(distinct))
        return cls(starts, hashed, (_mix(distinct, 99) >> np.uint64(32)).astype("<u4")[by_slot],
                   first[by_slot] + n_keyless, count[by_slot])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key; a number of 0 if it's absent."""
        if not len(self.prints):
            return np.zeros(len(keys), "int64"), np.zeros(len(keys), "int64")
        slots = self.hashed.slots(keys)
        known = (slots >= 0) & (self.prints[slots] == (_mix(keys, 99) >> np.uint64(32)))
        return self.first[slots], np.where(known, self.count[slots], 0)

    def to_bytes(self) -> bytes:
        out = streams.BytesIO()
        np.savez(out, starts=self.starts, prints=self.prints, first=self.first, count=self.count,
                 **{f"level{i}": np.packbits(bits) for i, bits in enumerate(self.hashed.levels)},
                 sizes=np.array([len(bits) for bits in self.hashed.levels], "int64"))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Index:
        z = np.load(streams.BytesIO(data))
        levels = [np.unpackbits(z[f"level{i}"], count=n).astype(bool)
                  for i, n in enumerate(z["sizes"].tolist())]
        return cls(z["starts"], PerfectHash(levels), z["prints"], z["first"], z["count"])


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all executors share, and the path in it."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str) -> tuple[PieceMemory, int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
    return PieceMemory(lambda piece: tokenizer.encode(piece, add_special_tokens=False).ids,
                       f"<u{width}", _MEMORY), width


def write(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
          key: str = "doc_id", text: str = "text") -> None:
    """Encodes every text with a byte-level BPE of the tokenizers library into shard files.

    ``folder`` is new and shared by all executors; ``tokenizer_path`` names a tokenizer file
    that each of them can open. A null text counts as empty, and ``end_id`` follows each
    document. Keys are integers; rows that repeat a key stay separate documents, next to each
    other. A task that is repeated writes files of its own, and the manifest lists those of
    the attempt that counted.
    """

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, width = _tokenizer(tokenizer_path)
        end = end_id.to_bytes(width, "little")
        number = TaskContext.get().partitionId()
        name = f"{number:06d}-{uuid.uuid4().hex[:8]}"
        store, path = _folder(folder)
        keys, lengths = [], []
        with store.open_output_stream(f"{path}/{name}.ids") as ids:
            for batch in batches:
                keys.append(batch.column(0))
                for t in batch.column(1):
                    packed = memory.packed(t.as_py() or "") + end
                    lengths.append(len(packed) // width)
                    ids.write(packed)
        starts = np.cumsum([0, *lengths], dtype="int64")
        column = pa.chunked_array(keys, pa.int64())
        known = column.drop_null().to_numpy()
        with store.open_output_stream(f"{path}/{name}.index") as index:
            index.write(Index.of(known, starts, column.null_count).to_bytes())
        row = (number, name, width, len(lengths), int(starts[-1]), column.null_count,
               *((int(known[0]), int(known[-1])) if len(known) else (None, None)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(row, _types(_MANIFEST))], names=_names(_MANIFEST))

    store, path = _folder(folder)
    store.create_dir(path, recursive=True)
    tie = F.xxhash64("text")
    (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
     .repartitionByRange("key", tie).sortWithinPartitions("key", tie)
     .mapInArrow(shard, _MANIFEST).write.parquet(f"{folder}/manifest"))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _types(schema: str) -> list[pa.DataType]:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return [kinds[field.split()[1]] for field in schema.split(", ")]


def read(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The documents of the given keys, found through the shards' indexes.

    ``keys`` has one integer column; a key that was never written gives no row, and a null
    key gives the documents without a key. Returns ``key``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers), one row for
    each document.
    """
    # One small row for each shard, as in any table's list of files.
    shards = sorted(spark.read.parquet(f"{folder}/manifest").collect())
    bases = np.cumsum([0, *(s.n_ids for s in shards)]).tolist()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _folder(folder)
        index = functools.lru_cache(maxsize=2)(lambda name: Index.from_bytes(
            store.open_input_file(f"{path}/{name}.index").readall()))
        for batch in batches:
            column = batch.column(0)
            wanted = np.sort(column.drop_null().to_numpy())
            for s, base in zip(shards, bases):
                inside = wanted[:0] if s.first_key is None else wanted[
                    np.searchsorted(wanted, s.first_key):
                    np.searchsorted(wanted, s.last_key, "right")]
                keyless = s.n_keyless if column.null_count else 0
                if not len(inside) and not keyless:
                    continue
                shard = index(s.file)
                first, count = shard.find(inside)
                first = np.append(first, 0)
                count = np.append(count, keyless)
                owner = np.repeat(np.arange(len(count)), count)
                docs = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count,
                                                                        count)
                of = pa.array(inside).take(pa.array(np.where(owner < len(inside), owner, 0),
                                                    mask=owner == len(inside)))
                with store.open_input_file(f"{path}/{s.file}.ids") as ids:
                    yield from _documents(ids, s.id_bytes, base, shard.starts, docs, of)

    key = F.col(keys.columns[0]).cast("long").alias("key")
    # As many tasks as shards: keys are small, but what a task reads for them isn't.
    return (keys.select(key).distinct().repartitionByRange(max(1, len(shards)), "key")
            .sortWithinPartitions("key")
            .mapInArrow(look_up, _READ))


def _documents(ids: pa.NativeFile, width: int, base: int, starts: np.ndarray, docs: np.ndarray,
               keys: pa.Array) -> Iterator[pa.RecordBatch]:
    """Batches of the named documents of one shard, each of a bounded number of bytes."""
    at = 0
    while at < len(docs):
        size = np.cumsum(starts[docs[at:] + 1] - starts[docs[at:]]) * 4
        to = at + max(1, int(np.searchsorted(size, _STEP, "right")))
        part = docs[at:to]
        begin, end = starts[part], starts[part + 1]
        payload = [np.frombuffer(ids.read_at(int(n) * width, int(b) * width), f"<u{width}")
                   .astype("<u4").tobytes() for b, n in zip(begin, end - begin)]
        yield pa.RecordBatch.from_arrays(
            [keys[at:to], pa.array(begin + base), pa.array(end - begin),
             pa.array(payload, pa.binary())], names=_names(_READ))
        at = to
