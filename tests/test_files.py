"""File decoding on small made-up files."""

import io
import tracemalloc
import zipfile
from decimal import Decimal

from marketlens.plans import raw_files
from marketlens.plans.common import settlement_fact
from marketlens.sources import files
from marketlens.sources.tables import ReportStore


def test_utf8_then_gbk_fallback():
    # Made-up report text for the test.
    text = "Type,Description\n注文,\"a, quoted\nline\"\n"
    assert files.decode_bytes(text.encode("utf-8")) == (text, "utf-8")
    assert files.decode_bytes(text.encode("gbk")) == (text, "gbk")
    assert list(files.split_records(text)) == [["Type", "Description"], ["注文", "a, quoted\nline"]]


def test_first_sheet_with_shared_and_inline_strings():
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    parts = {
        "xl/workbook.xml": f'<workbook {ns} {rel}><sheets><sheet name="a" sheetId="1" r:id="r1"/>'
                           f'<sheet name="b" sheetId="2" r:id="r2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/'
                                      'package/2006/relationships"><Relationship Id="r1" '
                                      'Target="worksheets/s9.xml"/><Relationship Id="r2" '
                                      'Target="worksheets/s1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst {ns}><si><t>Spend</t><rPh sb="0" eb="1"><t>guide</t></rPh></si><si><r><t>Cam</t></r>'
                                f'<r><t>paign</t></r></si></sst>',
        "xl/worksheets/s9.xml": f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="s"><v>1</v></c>'
                                f'<c r="C1" t="s"><v>0</v></c></row><row r="5"><c r="A5" '
                                f't="inlineStr"><is><t>AK101</t></is></c><c r="C5"><v>1.5</v></c>'
                                f'</row></sheetData></worksheet>',
        "xl/worksheets/s1.xml": f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr">'
                                f'<is><t>other sheet</t></is></c></row></sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    rows = list(files.workbook_rows(buf.getvalue()))
    assert rows == [(1, ["Campaign", "", "Spend"]), (5, ["AK101", "", "1.5"])]
    assert [r[0] for r in files.file_lines("VUS-A-01W-1.xlsx", buf.getvalue())] == [1, 5]
    assert list(files.file_lines("AUS-A-01W-1.pdf", b"%PDF")) == []


def test_line_ends_and_empty_lines():
    lines = list(files.file_lines("PUS-A-01W-1.txt", b'\xef\xbb\xbfa ,"b\r\n""c"""\r\n\nd\re,\n'))
    assert lines == [(1, ["\ufeffa ", 'b\r\n"c"'], "utf-8"), (3, ["d\re", ""], "utf-8")]


def workbook(rows, end="</sheetData></worksheet>"):
    """A made-up workbook of two columns."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/s1.xml"/></Relationships>')
        z.writestr("xl/worksheets/s1.xml", f"<worksheet {ns}><sheetData>" + "".join(
            f"<row><c><v>{i}</v></c><c><v>x{i}</v></c></row>" for i in range(rows)) + end)
    return buf.getvalue()


def test_memory_does_not_grow_with_the_rows_of_a_sheet():
    peaks = []
    for rows in (2_000, 40_000):
        content = workbook(rows)
        tracemalloc.start()
        assert sum(1 for _ in files.workbook_rows(content)) == rows
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]


def test_long_workbooks_come_whole_or_not_at_all(spark):
    rows = [("AUS-A-01W-1.xlsx", workbook(25_000)), ("AUS-A-01W-2.xlsx", workbook(25_000, end="</broken>"))]
    found = files.decode_report_files(spark.createDataFrame(rows, "path string, content binary"))
    good = found.filter("error IS NULL")
    assert good.count() == good.filter("file_name LIKE '%-1.xlsx' AND cells[1] = concat('x', line_no - 1)").count() == 25_000
    assert [r.file_name for r in found.filter("error IS NOT NULL").collect()] == ["AUS-A-01W-2.xlsx"]


def test_unreadable_files_are_recorded_and_stop_no_others(spark):
    rows = [("in/AUS-A-01W-1.csv", b"a,b\n"), ("AUS-A-01W-2.csv", b"\xff\xff"), ("AUS-A-01W-3.xlsx", b"PK"),
            ("AUS-A-01W-4.csv", None), ("AUS-A-01W-5.csv", b""), ("AUS-A-01W-6.pdf", b"%")]
    found = files.decode_report_files(spark.createDataFrame(rows, "path string, content binary")).collect()
    assert [(r.file_name, r.line_no, r.cells) for r in found if not r.error] == [("AUS-A-01W-1.csv", 1, ["a", "b"])]
    assert sorted(r.file_name[10] for r in found if r.error) == ["2", "3", "4"]


def test_settlements_from_hand_made_files(spark):
    """Headers on lines 7 and 8, a German column order, a file without header, a repeated line. All figures are made up."""
    head, notes = "date/time,type,sku,total\n", "note\n"
    contents = {"PUS-A-01W-1.csv": notes * 6 + head + 'Jan 1,Order,S1,"1,234.50"\n',
                "PUS-A-01W-2.csv": notes * 7 + head + "Jan 2,Refund,S2,-3\n",
                "PDE-B-02W-1.txt": notes * 7 + 'Datum/Uhrzeit,Gesamt,Typ\n1 Jan,"\u22121234,56",Bestellung\n',
                "PUS-A-01W-3.csv": notes * 9}
    rows = [(name, text.encode()) for name, text in contents.items()]
    mapped = {"date/time": "date_time", "Datum/Uhrzeit": "date_time", "type": "type", "Typ": "type", "sku": "sku",
              "total": "total", "Gesamt": "total"}
    header_map = spark.createDataFrame([(i, *pair) for i, pair in enumerate(mapped.items())],
                                       "ord bigint, org_column_name string, new_column_name string")
    decoded = files.decode_report_files(spark.createDataFrame([*rows, rows[0]], "path string, content binary"))
    lines = raw_files.readable_lines(decoded).drop("encoding")
    fact = settlement_fact(ReportStore(spark, "", settlement_lines=lines, header_map=header_map))
    filled = ("file_name", "line_no", "country", "account", "date_time", "type", "sku", "total")
    assert sorted(tuple(r[c] for c in filled) for r in fact.collect()) == [
        ("PDE-B-02W-1.txt", 9, "DE", "B", "1 Jan", "Bestellung", None, Decimal("-1234.56")),
        ("PUS-A-01W-1.csv", 8, "US", "A", "Jan 1", "Order", "S1", Decimal("1234.50")),
        ("PUS-A-01W-2.csv", 9, "US", "A", "Jan 2", "Refund", "S2", Decimal("-3"))]
    assert all(r[c] is None for r in fact.collect() for c in fact.columns if c not in filled)


def test_reports_from_files_have_one_figure_per_key(spark, small_store):
    found = raw_files.reports_from_folder(spark, small_store)
    keys = [(r.report, r.country, r.account, r.model_no, r.asin, r.measure) for r in found.collect()]
    assert len(keys) == len(set(keys)) > 0
