"""The publisher's zip archives as a Spark data source, one report a row.

An archive holds one large JSON document whose outer ``results`` lists the reports. A task reads one
archive as a stream and passes each report on as soon as it is complete, so memory follows the
largest report, not the archive. Whatever is wrong with an archive becomes a row with the reason,
and the other archives load as usual; only trouble in reaching the files stops the job.

    spark.dataSource.register(ArchiveSource)
    spark.read.format("report_archives").option("base_url", "https://").load(folder)
"""

from __future__ import annotations

import codecs
import json
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

CHUNK_BYTES = 1 << 20
#: A report that isn't complete within so many characters marks a damaged document.
LARGEST_REPORT = 1 << 26
#: Text passed on at once.
BATCH_CHARACTERS = 1 << 22
JSON_SPACE = " \t\n\r"
DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, UnicodeDecodeError)


class Damaged(Exception):
    """The archive can't be loaded; the text says why."""


def _unique(pairs: list[tuple[str, object]]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise Damaged("an object repeats a key")
    return found


def _no_number(name: str) -> None:
    raise Damaged(f"{name} is no JSON value")


class _JsonText:
    """A JSON document read piece by piece."""

    def __init__(self, source: BinaryIO):
        self.source, self.decoder = source, codecs.getincrementaldecoder("utf-8")()
        self.json = json.JSONDecoder(object_pairs_hook=_unique, parse_constant=_no_number)
        self.text, self.at, self.ended = "", 0, False

    def _more(self) -> None:
        left = self.text[self.at:]
        data = self.source.read(max(CHUNK_BYTES, len(left)))
        self.ended = not data
        self.text, self.at = left + self.decoder.decode(data, self.ended), 0

    def next(self) -> str:
        """The next character that isn't white space, or nothing at the end."""
        while True:
            while self.at < len(self.text) and self.text[self.at] in JSON_SPACE:
                self.at += 1
            if self.at < len(self.text) or self.ended:
                return self.text[self.at:self.at + 1]
            self._more()

    def take(self, wanted: str) -> str:
        found = self.next()
        if not found or found not in wanted:
            raise Damaged(f"expected {' or '.join(wanted)}, found {found or 'the end'}")
        self.at += 1
        return found

    def value(self) -> tuple[object, str]:
        """The next whole value and its text as written."""
        self.next()
        while True:
            try:
                value, end = self.json.raw_decode(self.text, self.at)
                if end < len(self.text) or self.ended:  # else a number may go on
                    text, self.at = self.text[self.at:end], end
                    return value, text
            except json.JSONDecodeError as error:
                if self.ended or len(self.text) - self.at > LARGEST_REPORT:
                    raise Damaged(f"incomplete or malformed JSON: {error.msg}") from None
            except RecursionError:
                raise Damaged("values are nested too deeply") from None
            self._more()


def outer_results(source: BinaryIO) -> Iterator[str]:
    """The text of every object in the document's outer ``results``, unchanged; raises ``Damaged`` where it breaks."""
    document, names = _JsonText(source), set()
    document.take("{")
    more = document.next() != "}"
    while more:
        name, _ = document.value()
        if not isinstance(name, str):
            raise Damaged("a name isn't text")
        if name in names:
            raise Damaged("an object repeats a key")
        names.add(name)
        document.take(":")
        if name != "results":
            document.value()
        else:
            document.take("[")
            going = document.next() != "]"
            while going:
                report, text = document.value()
                if not isinstance(report, dict):
                    raise Damaged("an element of results is no object")
                yield text
                going = document.next() != "]" and document.take(",") == ","
            document.take("]")
        more = document.next() != "}" and document.take(",") == ","
    document.take("}")
    if document.next():
        raise Damaged("text follows the document")
    if "results" not in names:
        raise Damaged("the document has no results")


def archive_reports(archive: BinaryIO) -> Iterator[tuple[str | None, int | None, str | None, str | None]]:
    """(member, line_no, body, error) of every report in the first .json member; a fault ends it with a row of its own."""
    member = None
    try:
        with zipfile.ZipFile(archive) as opened:
            member = next((name for name in opened.namelist() if name.endswith(".json")), None)
            if member is None:
                raise Damaged("no .json member")
            with opened.open(member) as source:
                for number, text in enumerate(outer_results(source), 1):
                    yield member, number, text, None
    except (Damaged, *DAMAGE) as error:
        yield member, None, None, str(error) or type(error).__name__


@dataclass
class ArchiveFile(InputPartition):
    path: str
    src_file: str


class ArchiveReader(DataSourceReader):
    def __init__(self, folder: str, base_url: str):
        self.folder, self.base_url = folder, base_url

    def partitions(self) -> list[ArchiveFile]:
        store, root = fs.FileSystem.from_uri(_uri(self.folder))
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        inside = sorted(f.path for f in found if f.type == fs.FileType.File and f.path.endswith(".zip"))
        return [ArchiveFile(p, self.base_url + p[len(root):].lstrip("/")) for p in inside]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(_uri(self.folder))
        rows, size = [(partition.src_file, None, None, None, None)], 0
        with store.open_input_file(partition.path) as archive:
            for row in archive_reports(archive):
                rows.append((partition.src_file, *row))
                size += len(row[2] or "")
                if size >= BATCH_CHARACTERS:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)


def _uri(path: str) -> str:
    return path if "://" in path else "file://" + path.removeprefix("file:")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"src_file": pa.string(), "member": pa.string(), "line_no": pa.int64(), "body": pa.string(), "error": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=list(types))


class ArchiveSource(DataSource):
    """``report_archives``: all .zip files below a folder. ``base_url`` and the path below the folder make ``src_file``.

    An archive's first row only names it, so that one without reports is listed too. In the others, ``body`` is a
    report as written, or ``error`` says why the archive can't be loaded.
    """

    @classmethod
    def name(cls) -> str:
        return "report_archives"

    def schema(self) -> str:
        return "src_file string, member string, line_no long, body string, error string"

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("base_url", ""))
