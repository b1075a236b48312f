"""Decoding of delivered files (workbooks, XML spreadsheets, CSV) on the executors.

Whole files arrive as binary content, one row per file, and are decoded in
small Arrow batches with the standard library.  The content alone decides the
format.  The first row becomes the header and every following row a list of
cell texts aligned with it.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
SPREADSHEET = "{urn:schemas-microsoft-com:office:spreadsheet}"
DECODED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])
_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str) -> int:
    letters = _REF.match(ref).group(1)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text(node) -> str:
    """Concatenated text of a string item (plain or rich-text runs)."""
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rel_id = sheet.get(f"{{{NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath("xl/" + target)
    raise ValueError("first sheet not found")


def decode_xlsx(content: bytes) -> list[list[str]]:
    """All rows of the first sheet as lists of cell texts (gaps become '')."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", NS)]
        sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        cells: dict[int, str] = {}
        for pos, c in enumerate(row.findall("m:c", NS)):
            ref = c.get("r")
            col = _column_index(ref) if ref else pos
            kind = c.get("t")
            if kind == "inlineStr":
                node = c.find("m:is", NS)
                value = _text(node) if node is not None else ""
            else:
                v = c.find("m:v", NS)
                raw = v.text if v is not None and v.text is not None else ""
                value = shared[int(raw)] if kind == "s" and raw else raw
            cells[col] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i, "") for i in range(width)])
    return rows


def decode_xml_spreadsheet(content: bytes) -> list[list[str]]:
    """All rows of the first sheet of an XML spreadsheet (2003 form); skipped cells become ''."""
    sheet = ElementTree.fromstring(content).find(f"{SPREADSHEET}Worksheet")
    if sheet is None:
        raise ValueError("no worksheet")
    rows = []
    for row in sheet.iter(f"{SPREADSHEET}Row"):
        cells: list[str] = []
        for c in row.findall(f"{SPREADSHEET}Cell"):
            at = int(c.get(f"{SPREADSHEET}Index", len(cells) + 1)) - 1
            data = c.find(f"{SPREADSHEET}Data")
            cells += [""] * (at - len(cells)) + ["" if data is None else "".join(data.itertext())]
            cells += [""] * int(c.get(f"{SPREADSHEET}MergeAcross", 0))
        rows.append(cells)
    return rows


def decode_csv(content: bytes) -> list[list[str]]:
    """All rows of a comma-separated UTF-8 text, with or without a byte-order mark."""
    text = content.decode("utf-8-sig")
    csv.field_size_limit(max(len(text), 131072))
    return list(csv.reader(io.StringIO(text, newline=""), strict=True))


def decode_file(content: bytes) -> list[list[str]]:
    if content.startswith(b"PK"):
        return decode_xlsx(content)
    if content.removeprefix(b"\xef\xbb\xbf").lstrip().startswith(b"<"):
        return decode_xml_spreadsheet(content.removeprefix(b"\xef\xbb\xbf").lstrip())
    return decode_csv(content)


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for file_id, content in zip(pdf["file_id"], pdf["content"]):
            header, error, rows = None, None, []
            try:
                header, *rows = decode_file(bytes(content or b"")) or [[]]
            except (zipfile.BadZipFile, zlib.error, EOFError, KeyError, IndexError, AttributeError, ValueError,
                    csv.Error, ElementTree.ParseError) as exc:
                error = f"{type(exc).__name__}: {exc}"
            out = [(file_id, header, i, cells + [""] * (len(header) - len(cells)), None)
                   for i, cells in enumerate(rows, start=1)]
            yield pd.DataFrame(out or [(file_id, header, None, None, error)],
                               columns=[f.name for f in DECODED_SCHEMA.fields]).astype({"row_no": "Int32"})


def decode_files(files: DataFrame) -> DataFrame:
    """Rows (file_id, header, row_no, cells, error) from (file_id, content) rows.

    A file without data rows gives one row without cells; one that cannot be
    decoded gives one row with its error instead of failing the job.
    """
    return files.select("file_id", "content").mapInPandas(_decode_batches, DECODED_SCHEMA)


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """The files under a folder as rows (file_id, file_name, received_at, content)."""
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return raw.select(F.xxhash64("path").alias("file_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"),
                      F.col("modificationTime").alias("received_at"), "content")
