"""Token ids of documents in files that are read one document at a time.

Each document is one zstandard frame of little-endian unsigned 32-bit ids with a checksum
of its own. Behind the frames a skippable frame lists the doc_ids, and a last one is the
seek table of the public zstandard seekable format: compressed size, size and checksum
of every frame. A reader takes the tables from the end of a file and then decompresses
only the documents that it wants; any zstandard tool can still read the file as a whole.
"""

from __future__ import annotations

import codecs
import gc
import os
import re
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from postmarket.llm.stored import stored
from postmarket.session import new_workspace

DOCUMENTS_MAGIC, SEEK_MAGIC, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
#: Words whose ids a task remembers before it starts anew.
REMEMBERED_WORDS = 250_000
#: Text whose new words are encoded together.
TEXTS_BYTES = 1 << 22
FILES = "file string, part int, first_doc long, documents long, tokens long"


#: How the tokenizer cuts a word: endings, letters, single digits, marks. Bytes beyond ASCII are letters unless found otherwise.
PARTS = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z\x80-\xff]+|[0-9]|[^a-z0-9\x80-\xff]+")
#: Marks that only the tokenizer itself reads rightly: control characters and the brackets of its own control strings.
UNUSUAL = re.compile(rb"[\x00-\x1f\x7f]|<\|")


def _byte_letters() -> str:
    """The character that stands for each byte in the model's alphabet: itself if printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(spare)) for b in range(256))


class WordEncoder:
    """Encodes texts as the tokenizer does, but each distinct part of a word only once.

    For tokenizers that ignore case, drop white space and cut words as ``PARTS`` does.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.end = struct.pack("<I", end_id)
        self.known: dict[bytes, bytes] = {}
        self.pieces = self.tokenizer.model.tokenize
        self.letters = _byte_letters()

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text as bytes, the end id last. Texts are taken together to about ``TEXTS_BYTES``."""
        at = 0
        while at < len(texts):
            split, size = [], 0
            while at < len(texts) and size < TEXTS_BYTES:
                split.append(texts[at].split())
                size += len(texts[at])
                at += 1
            gc.disable()  # the many small objects hold no cycles, but would set it off again and again
            try:
                self._learn(set().union(*split))
            finally:
                gc.enable()
            for words in split:
                yield b"".join(map(self.known.__getitem__, words)) + self.end

    def _learn(self, words: set[bytes]) -> None:
        known = self.known
        new = words.difference(known)
        if len(known) + len(new) > REMEMBERED_WORDS:
            known = self.known = {word: known[word] for word in words.difference(new)}
        other = []
        for word in new:
            ids = []
            small = word.lower()
            for part in (small,) if small.isalpha() else PARTS.findall(small):
                found = known.get(part)
                if found is None:
                    found = self._part(part)
                    if found is None:
                        other.append(word)
                        break
                    known[part] = found
                ids.append(found)
            else:
                known[word] = ids[0] if len(ids) == 1 else b"".join(ids)
        for i in range(0, len(other), 10_000):
            known.update(zip(other[i:i + 10_000], self._whole(other[i:i + 10_000])))

    def _part(self, part: bytes) -> bytes | None:
        """The ids of letters, a digit or marks; None for what only the tokenizer as a whole reads rightly."""
        if part.isascii():
            if UNUSUAL.search(part):
                return None
        else:
            text = unicodedata.normalize("NFC", part.decode("utf-8", "replace"))
            small = text.lower()
            if not small.isalpha() or "\u03a3" in text:  # a last sigma has a small form of its own
                return None
            part = small.encode()
        ids = [t.id for t in self.pieces(codecs.charmap_decode(part, "strict", self.letters)[0])]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _whole(self, words: list[bytes]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for e in encoded for ids in (e.ids,)]


class TokenFileWriter:
    def __init__(self, sink: BinaryIO):
        self.sink, self.ids, self.entries = sink, [], []
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)

    def add(self, doc_id: int, tokens: bytes) -> None:
        frame = self.packer.compress(tokens)
        self.sink.write(frame)
        self.ids.append(doc_id)
        self.entries.append((len(frame), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))

    def finish(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        table = np.array(self.entries, ENTRY).tobytes() + struct.pack("<IBI", len(self.entries), 0x80, SEEKABLE)
        self.sink.write(struct.pack("<II", DOCUMENTS_MAGIC, len(ids)) + ids + struct.pack("<II", SEEK_MAGIC, len(table)) + table)


def read_tokens(source: BinaryIO, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, ids) of the wanted documents of one file, or of all, in file order; checks every frame it reads."""
    size = source.seek(0, 2)
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the file")
    table_at = size - 9 - count * ENTRY.itemsize
    source.seek(table_at)
    table = np.frombuffer(source.read(count * ENTRY.itemsize), ENTRY)
    source.seek(table_at - 8 - 8 * count)
    doc_ids = np.frombuffer(source.read(8 * count), "<i8")
    starts = np.concatenate(([0], np.cumsum(table["packed"].astype(np.int64))[:-1]))
    chosen = range(count) if wanted is None else np.flatnonzero(np.isin(doc_ids, list(wanted))).tolist()
    opener = zstandard.ZstdDecompressor()
    for k in chosen:
        source.seek(int(starts[k]))
        tokens = opener.decompress(source.read(int(table["packed"][k])))
        if len(tokens) != table["size"][k] or xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF != table["check"][k]:
            raise ValueError(f"document {doc_ids[k]} doesn't match its checksum")
        yield int(doc_ids[k]), np.frombuffer(tokens, "<u4")


def _opened(path: str) -> BinaryIO:
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


@dataclass(frozen=True)
class TokenFiles:
    """Written token files: ``files`` has a row per file with its place in the order of documents."""

    files: DataFrame

    def documents(self) -> DataFrame:
        """(doc_id, start, n_tokens, ids_crc32) of every document, read back from the files.

        ``start`` counts the ids of all documents before it, ``ids_crc32`` is the unsigned
        crc32 of its little-endian ids.
        """

        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for path, start in zip(batch["file"], batch["start"]):
                    rows = []
                    with _opened(path) as source:
                        for doc_id, ids in read_tokens(source):
                            rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                            start += len(ids)
                    yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

        spread = self.files.repartition(max(1, self.files.count()), "part")
        return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int) -> TokenFiles:
    """Write the ids of every whole text in ascending doc_id order, ``end_id`` after each document.

    Null texts are empty. Repeated rows are written each time, a null doc_id as -1, first.
    Only doc_id and text are read. A task that is run again writes a file of a new name; only
    files of finished tasks are listed, so a lost executor leaves no half or double documents.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "token-files")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = None
        tokens = 0
        for batch in batches:
            if not len(batch):
                continue
            if writer is None:
                part = TaskContext.get().partitionId()
                path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:12]}.tokens"
                store, name = fs.FileSystem.from_uri(path)
                store.create_dir(name.rpartition("/")[0], recursive=True)
                sink = store.open_output_stream(name)
                writer, encoder = TokenFileWriter(sink), WordEncoder(definition.value, end_id)
            for doc_id, ids in zip(batch["doc_id"].tolist(), encoder.encode(batch["text"].tolist())):
                writer.add(doc_id, ids)
                tokens += len(ids) // 4
        if writer is not None:
            writer.finish()
            sink.close()
            yield pd.DataFrame({"file": [path], "part": part, "first_doc": writer.ids[0],
                                "documents": len(writer.ids), "tokens": tokens})

    ordered = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
                               F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = stored(ordered.mapInPandas(write, FILES), "token-file-list")
    rows, start = [], 0
    for row in sorted(written.collect(), key=lambda r: r["part"]):  # a row per file
        rows.append((*row, start))
        start += row["tokens"]
    return TokenFiles(spark.createDataFrame(rows, FILES + ", start long"))
