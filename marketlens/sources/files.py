"""Reading report files from a folder into report lines.

Files are read with Spark's ``binaryFile`` source and decoded on the
executors with ``mapInPandas``, one file per input row, so decoding runs in
parallel across files and never on the driver. A file becomes rows of
``(file_name, line_no, cells)``, the same shape the line-based ingest reads:

* ``.xlsx`` (tested first): the first worksheet, one line per sheet row;
* ``.csv`` and ``.txt``: bytes decoded as UTF-8, falling back to GBK when
  that fails, then split as comma-separated records (quotes honoured);
* anything else gives no rows.

Python is needed here only because Spark's readers cannot retry a charset
per file or read workbooks; all later work is native.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched, islice
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# The decoders run in Python workers, which need not have this package
# installed: ship the module's functions by value with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_SCHEMA = "file_name string, line_no int, cells array<string>, encoding string, error string"
PART_LINES = 10_000  # lines in memory at a time
_LONE_CR = "\uffff"  # never a character of text
# What reading damaged bytes or workbooks raises.
_UNREADABLE = (ValueError, LookupError, StopIteration, AttributeError, TypeError, EOFError, NotImplementedError,
               RuntimeError, zlib.error, zipfile.BadZipFile, ElementTree.ParseError)
_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"


def decode_bytes(content: bytes) -> tuple[str, str]:
    """Text of a report file: UTF-8, or GBK when the bytes are not UTF-8."""
    try:
        return content.decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        return content.decode("gbk"), "gbk"


def split_records(text: str) -> Iterator[list[str]]:
    """Comma-separated records of a text file, one by one; an empty line has no cells.

    Quoted fields may hold commas and line breaks. Records end at LF or CRLF;
    a lone CR is text, so it is masked while the csv module reads.
    """
    csv.field_size_limit(2**31 - 1)
    masked = re.sub("\r(?!\n)", _LONE_CR, text)
    for row in csv.reader(io.StringIO(masked, newline="\n")):
        yield [cell.replace(_LONE_CR, "\r") for cell in row]


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _string(item) -> str:
    """Text of a string item, plain or in runs, without its phonetic guides."""
    return "".join(t.text or "" for part in (item, *item.findall(f"{_NS}r")) for t in part.findall(f"{_NS}t"))


def _elements(book: zipfile.ZipFile, part: str, tag: str) -> Iterator[ElementTree.Element]:
    """The elements ``tag`` of a workbook part, each forgotten once the next is asked for."""
    with book.open(part) as xml:
        around: list[ElementTree.Element] = []
        for event, element in ElementTree.iterparse(xml, ("start", "end")):
            if event == "start":
                around.append(element)
                continue
            around.pop()
            if element.tag == f"{_NS}{tag}":
                yield element
                (around[-1] if around else element).clear()


def workbook_rows(content: bytes) -> Iterator[tuple[int, list[str]]]:
    """Row numbers and cell texts of the first worksheet (left-out cells as '').

    Rows are read one by one, so memory holds the shared strings and one row.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names, number = set(book.namelist()), 0
        shared = []
        if "xl/sharedStrings.xml" in names:
            shared = [_string(si) for si in _elements(book, "xl/sharedStrings.xml", "si")]
        for row in _elements(book, _first_sheet(book, names), "row"):
            number = int(row.get("r") or number + 1)
            cells: dict[int, str] = {}
            for c in row.iter(f"{_NS}c"):
                kind, ref = c.get("t"), c.get("r")
                if kind == "inlineStr":
                    text = c.find(f"{_NS}is")
                    value = "" if text is None else _string(text)
                else:
                    value = c.findtext(f"{_NS}v") or ""
                    if kind == "s" and value:
                        value = shared[int(value)]
                cells[_column_index(ref) if ref else max(cells, default=-1) + 1] = value
            yield number, [cells.get(i, "") for i in range(max(cells, default=-1) + 1)]


def _first_sheet(book: zipfile.ZipFile, names) -> str:
    """Path of the workbook's first sheet, following the workbook relationships."""
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    first = next(workbook.iter(f"{_NS}sheet"))
    rel_id = first.get(f"{_REL_NS}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else posixpath.join("xl", target)
    return sorted(n for n in names if n.startswith("xl/worksheets/"))[0]


def file_lines(file_name: str, content: bytes) -> Iterator[tuple[int, list[str], str]]:
    """(line_no, cells, encoding) of a report file's non-empty lines, by its name's format."""
    if ".xlsx" in file_name:
        yield from ((number, row, "xlsx") for number, row in workbook_rows(content) if row)
    elif ".csv" in file_name or ".txt" in file_name:
        text, encoding = decode_bytes(content)
        yield from ((i, row, encoding) for i, row in enumerate(split_records(text), start=1) if row)


def decode_report_files(files: DataFrame) -> DataFrame:
    """Binary report files ``(path, content)`` -> report lines with the charset used.

    A file that can't be read gives one row with its ``error`` and no cells.
    """

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = posixpath.basename(path or "")
                try:
                    lines = file_lines(name, bytes(content))
                    parts = [tuple(islice(lines, PART_LINES))]
                    # Damage may show at the end only, so a longer file is read through before any line is passed on.
                    if sum(1 for _ in lines):
                        parts = batched(file_lines(name, bytes(content)), PART_LINES)
                except _UNREADABLE as problem:
                    parts = [[(None, None, None, f"{type(problem).__name__}: {problem}")]]
                for part in parts:
                    rows = pd.DataFrame([(name, *line) if len(line) == 4 else (name, *line, None) for line in part],
                                        columns=["file_name", "line_no", "cells", "encoding", "error"])
                    yield rows.astype({"line_no": "Int32"})

    return files.select("path", "content").mapInPandas(decode, LINES_SCHEMA)


def read_report_folder(spark: SparkSession, folder: str, kinds: str = "DAVHP") -> DataFrame:
    """Decoded lines and errors of the files in ``folder`` whose kind letter is in ``kinds``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"[{kinds}]*")
             .load(folder))
    return decode_report_files(files)
