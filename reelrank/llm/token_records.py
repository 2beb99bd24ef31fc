"""Token ids in length-delimited binary records, with an index of offsets.

A file is a row of records in the order of the document ids::

    8 bytes  length of the payload
    4 bytes  masked checksum of those 8 bytes
    payload  1 byte: bytes of an id (2 or 4); 1 byte: 1 if a document id follows, 0 if it is null;
             8 bytes: document id; then the token ids
    4 bytes  masked checksum of the payload
    1 byte   line feed

All numbers are little-endian.  Checksums are CRC-32, rotated and shifted by a
constant, so that records nested in a payload do not check out by themselves.
Spark's text writer writes the files, so they go to any storage that Spark
reaches, and a task that fails leaves none behind.  The index gives the file,
offset and length of every record, for reads in any order.
"""

from __future__ import annotations

import io
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm.common import written

#: Text that goes into one file, about, in bytes.
FILE_BYTES = 32 << 20
#: Distinct words that a worker remembers; beyond it, it starts afresh.
CACHED_WORDS = 500_000
DOCUMENTS_AT_ONCE = 256
_HEAD, _DOCUMENT = struct.Struct("<QI"), struct.Struct("<BBq")
_UNEVEN_SPACE = re.compile(r"^\s|\s\s|\s$")


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated right by 15 bits and shifted by a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def to_record(doc_id: int | None, ids: bytes, id_bytes: int) -> bytes:
    """One document's record without its line feed; ``ids`` are token ids of ``id_bytes`` bytes each."""
    payload = _DOCUMENT.pack(id_bytes, doc_id is not None, doc_id or 0) + ids
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))))


def read_record(file: BinaryIO, offset: int) -> tuple[int | None, np.ndarray]:
    """``doc_id`` and token ids of the record at ``offset`` of a file opened for reading bytes."""
    file.seek(offset)
    head = file.read(_HEAD.size)
    length, checksum = _HEAD.unpack(head)
    if masked_checksum(head[:8]) != checksum:
        raise ValueError(f"no record at offset {offset}")
    payload = file.read(length)
    if masked_checksum(payload) != struct.unpack("<I", file.read(4))[0]:
        raise ValueError(f"damaged record at offset {offset}")
    id_bytes, known, doc_id = _DOCUMENT.unpack_from(payload)
    return (doc_id if known else None), np.frombuffer(payload, f"<u{id_bytes}", offset=_DOCUMENT.size)


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer cuts a text before every single space between two words,
    so the ids of a text are those of its words, each with its space.  Texts
    with any other run of white space are encoded as a whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        # Byte-level pieces write the space as this letter.
        self.begins_word = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120")
                                     for i in range(self.tokenizer.get_vocab_size())])
        # A first word, which has no space, is kept under a key that begins with one.
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, f"<u{self.id_bytes}").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words in one text, and cut its ids where a piece begins with a space."""
        ids = np.frombuffer(self._encode(["".join([" " + w for w in words])])[0], f"<u{self.id_bytes}")
        starts = np.flatnonzero(self.begins_word[ids]) * self.id_bytes
        packed = ids.tobytes()
        self.known.update(zip(words, (packed[a:b] for a, b in zip(starts, [*starts[1:], len(packed)]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of every text."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        whole = [i for i, t in enumerate(texts) if _UNEVEN_SPACE.search(t)]
        found = [t.split(" ") for t in texts]
        for split in found:
            split[0] = " " + split[0]
        for i in whole:
            found[i] = []
        new = set().union(*found).difference(self.known)
        first = [w for w in new if w[0] == " "]
        self.known.update(zip(first, self._encode([w[1:] for w in first])))
        self._learn(list(new.difference(first)))
        encoded = [b"".join(map(self.known.__getitem__, split)) for split in found]
        for i, ids in zip(whole, self._encode([texts[i] for i in whole])):
            encoded[i] = ids
        return encoded


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder, kept from task to task."""
    return WordEncoder(tokenizer_file)


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Write the token ids of all documents, each followed by ``end_id``, in the order of ``doc_id``.

    A null text is empty; null ids come first.  Rows that repeat an id are
    documents of their own, next to each other.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(tokenizer_file)
        end = int(end_id).to_bytes(words.id_bytes, "little")
        for rows in batches:
            for at in range(0, len(rows), DOCUMENTS_AT_ONCE):
                some = rows[at:at + DOCUMENTS_AT_ONCE]
                yield pd.DataFrame({"record": [
                    to_record(int(i) if known else None, ids + end, words.id_bytes)
                    for i, known, ids in zip(some["id"], some["known"], words.encode(some["text"].tolist()))]})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = ["doc_id", F.xxhash64("text")]
    (texts.repartitionByRange(size // FILE_BYTES + 1, *order).sortWithinPartitions(*order)
     .select(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNotNull().alias("known"), "text")
     .mapInPandas(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\n").text(folder))


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            file, rows, before = io.BytesIO(content), [], 0
            while (offset := file.tell()) < len(content):
                doc_id, ids = read_record(file, offset)
                file.seek(1, io.SEEK_CUR)
                rows.append((path, doc_id, offset, file.tell() - offset, before, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                before += len(ids)
            yield pd.DataFrame(rows, columns=["path", "doc_id", "offset", "n_bytes", "before", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, path, offset, n_bytes, start, n_tokens, ids_crc32`` of every record, all checksums verified.

    ``start`` counts the token ids of all records before it.  The index is
    written once, beside the work tables; only the totals of the files are put
    in order in one task.
    """
    records = written(spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(
        _index, "path string, doc_id long, offset long, n_bytes long, before long, n_tokens long, ids_crc32 long"), "record-index")
    # By number, as part-100000 comes before part-99999 as text.
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long")
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    files = (records.groupBy("path").agg(F.sum("n_tokens").alias("total"))
             .select("path", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("file_start")))
    return (records.join(files, "path")
            .select("doc_id", "path", "offset", "n_bytes", (F.col("file_start") + F.col("before")).alias("start"),
                    "n_tokens", "ids_crc32"))
