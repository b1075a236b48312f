"""Delivered files of every format, and the CSV form of the canonical table."""

import datetime as dt
import io
import tempfile
import zipfile
from xml.sax.saxutils import escape

import pytest

from drylands.plans.ingest import ingest_raw_files
from drylands.sources.canonical import load_canonical_csv, write_canonical_csv
from drylands.sources.station_files import ingest_contents, stitch_files
from drylands.sources.workbooks import decode_file

# Made-up file: padded and aliased headers, a typed-in month, a missing measure, a line break, a total row.
ROWS = [[" YEAR ", "Mon", "tavg", "TMAX", "t_min", "Rain", "Notes"],
        ["2001", "03", "12.5", "20", "5", "", 'gauge "A", moved\nuphill'],
        ["2001", "4", "n/a", "21", "6", "7.5", ""], ["Total", "", "", "", "", "7.5", ""]]
WANT = [("A1", 2001, 3, 12.5, 20.0, 5.0, None), ("A1", 2001, 4, None, 21.0, 6.0, 7.5)]


def as_csv(rows):
    def field(v):
        return '"' + v.replace('"', '""') + '"'
    return ("﻿" + "\r\n".join(",".join(map(field, r)) for r in rows)).encode()


def as_xml(rows):
    space = "urn:schemas-microsoft-com:office:spreadsheet"
    body = "".join("<Row>" + "".join(f'<Cell ss:Index="{i}"><Data ss:Type="String">{escape(v)}</Data></Cell>'
                                     for i, v in enumerate(r, 1) if v) + "</Row>" for r in rows)
    return (f'<?xml version="1.0"?><Workbook xmlns="{space}" xmlns:ss="{space}"><Worksheet><Table>{body}'
            "</Table></Worksheet></Workbook>").encode()


def as_xlsx(rows):
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    body = "".join(f'<row r="{n}">' + "".join(f'<c r="{chr(65 + i)}{n}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
                                              for i, v in enumerate(r) if v) + "</row>" for n, r in enumerate(rows, 1))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        # The sheet listed first is stored second.
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="D" r:id="b"/>'
                                      '<sheet name="X" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{package}"><Relationship Id="a" '
                   'Target="worksheets/sheet1.xml"/><Relationship Id="b" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>')
    return out.getvalue()


FORMATS = {"A1.csv": as_csv, "A1.xls": as_xml, "A1.xlsx": as_xlsx}


def _stations(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "station string")


def _files(spark, *rows):
    return spark.createDataFrame([(i, name, dt.datetime(2024, 1, day), content) for i, name, day, content in rows],
                                 "file_id long, file_name string, received_at timestamp, content binary")


def test_every_format_holds_the_same_cells():
    for write in FORMATS.values():
        rows = [r + [""] * (7 - len(r)) for r in decode_file(write(ROWS))]
        assert rows == ROWS


@pytest.mark.parametrize("name", FORMATS)
def test_folder_of_files_becomes_canonical_rows(spark, small_dir, name):
    station = spark.read.parquet(f"{small_dir}/stations.parquet").first().station
    folder = tempfile.mkdtemp(prefix="delivered-")
    with open(f"{folder}/{name.replace('A1', station)}", "wb") as f:
        f.write(FORMATS[name](ROWS))
    rows = ingest_raw_files(spark, small_dir, folder).collect()
    assert [tuple(r) for r in rows] == [(station, *w[1:]) for w in WANT]


def test_latest_of_equal_names_counts_and_broken_files_are_reported(spark):
    broken = as_xlsx(ROWS)[:200]
    files = _files(spark, (1, "A1.xls", 2, as_xml(ROWS)), (2, "A1.xls", 1, broken), (3, "B1.xlsx", 1, broken),
                   (4, "B1.csv", 1, as_csv(ROWS)), (5, "C1.csv", 1, as_csv([r[:5] for r in ROWS])))
    rows, skipped = ingest_contents(files, _stations(spark, "A1", "B1", "C1"))
    assert sorted(map(tuple, rows.collect()), key=str) == WANT
    report = {r.station: r.missing for r in skipped.collect()}
    assert set(report) == {"B1", "C1"} and report["C1"] == "precip_sum" and "BadZipFile" in report["B1"]


def test_stitching_prefers_later_files_and_fills_gaps(spark):
    header = ROWS[0][:6]
    files = spark.createDataFrame([(1, "A1_a.csv", dt.datetime(2024, 1, 1), header),
                                   (2, "A1_b.csv", dt.datetime(2024, 2, 1), header)],
                                  "file_id long, file_name string, received_at timestamp, header array<string>")
    cells = [(1, 1, ["2001", "1", "5", "9", "1", "30"]), (1, 2, ["2002", "1", "7", "9", "1", "50"]),
             (2, 1, ["2002", "1", "8", "", "1", "50"]), (2, 2, ["2003", "1"])]
    rows = spark.createDataFrame(cells, "file_id long, row_no int, cells array<string>")
    series = {(r.year, r.month): r for r in stitch_files(files, _stations(spark, "A1"), rows).collect()}
    assert len(series) == 25
    assert (series[2002, 1].temp_avg, series[2002, 1].temp_max) == (8.0, 9.0)
    last, gap = series[2003, 1], series[2001, 6]
    assert (last.temp_avg, last.precip_sum, last.observed, last.imputed_temp_avg) == (6.5, 40.0, True, True)
    assert (gap.temp_avg, gap.observed, gap.imputed_temp_avg) == (None, False, True)


CANONICAL = "station string, year int, month int, temp_avg double, temp_max double, temp_min double, precip_sum double"


def test_canonical_csv_keeps_every_value(spark):
    # Made-up station names with everything that CSV readers tend to change.
    names = ["", " A ", 'say "x"', "a,b", "line\nbreak", "Żółć", "\\", None]
    rows = [(n, 2001, 1, 0.1 + 0.2, None, -1e-300, 1e22) for n in names] * 2
    path = tempfile.mkdtemp(prefix="canonical-") + "/table"
    write_canonical_csv(spark.createDataFrame(rows, CANONICAL), path)
    got = [tuple(r)[:7] for r in load_canonical_csv(spark, path).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_canonical_csv_finds_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="canonical-")
    with open(f"{folder}/a.csv", "w") as f:
        f.write("station,year,month,temp_avg,temp_max,temp_min,precip_sum\nA,2001,2,1,2,3,4\n")
    with open(f"{folder}/b.csv", "w") as f:
        f.write("month,extra,year,station,precip_sum,temp_min,temp_max,temp_avg\n1,x,2001,A,4,3,2,1\n")
    got = [tuple(r) for r in load_canonical_csv(spark, folder).collect()]
    assert got == [("A", 2001, m, 1.0, 2.0, 3.0, 4.0, dt.date(2001, m, 1)) for m in (1, 2)]
    with open(f"{folder}/c.csv", "w") as f:
        f.write("station,year,month,temp_avg,temp_max,temp_min\n")
    with pytest.raises(ValueError, match="c.csv lacks columns: precip_sum"):
        load_canonical_csv(spark, folder)
