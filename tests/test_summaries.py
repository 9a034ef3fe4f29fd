"""Combining summary files of different forms, made up for the tests."""

import zipfile

from runledger.operators import summaries

SHEET = """<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>1</v></c><c r="B1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>note</t></is></c></row>
<row r="2"><c r="A2"><v>12.0</v></c><c r="C2" t="str"><v>1.0</v></c></row>
<row r="3"><c r="B3"><v>0.25</v></c><c r="C3"><v>1E3</v></c><c r="AA3"><v>7</v></c></row></sheetData></worksheet>"""
STRINGS = """<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><t>depth</t></si><si><r><t>con</t></r><r><t>tig</t></r></si></sst>"""


def test_summaries_with_any_columns(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "b.xlsx", "w") as book:
        book.writestr("xl/worksheets/sheet1.xml", SHEET)
        book.writestr("xl/sharedStrings.xml", STRINGS)
    (tmp_path / "a.tsv").write_bytes("gene\tscore\r\nß\t1\r\n\nx\t2\t3".encode())
    (tmp_path / "empty.xlsx").write_bytes(b"")
    (tmp_path / "broken.xlsx").write_bytes(b"no workbook")
    names = ["a.tsv", "b.xlsx", "empty.xlsx", "broken.xlsx", "missing.tsv"]
    files = spark.createDataFrame([("p", n, str(tmp_path / n)) for n in names], "process_id string, rel_path string, path string")
    lines = summaries.summary_lines(files).persist()
    good = {(r.rel_path, r.line_no): [tuple(c) for c in r.cells] for r in lines.filter("error IS NULL").collect()}
    wide = good.pop(("b.xlsx", 2))
    assert good == {
        ("a.tsv", 1): [("gene", "ß"), ("score", "1")], ("a.tsv", 2): [("gene", ""), ("score", None)],
        ("a.tsv", 3): [("gene", "x"), ("score", "2"), (None, "3")], ("b.xlsx", 1): [("contig", "12"), ("depth", None), ("note", "1.0")],
    }
    assert wide[:3] == [("contig", None), ("depth", "0.25"), ("note", "1000")] and wide[-1] == (None, "7") and len(wide) == 27
    assert {r.rel_path for r in lines.filter("error IS NOT NULL").collect()} == {"broken.xlsx"}

    attrs = spark.createDataFrame([("p", "run_accession", "R1")], "process_id string, attribute_key string, attribute_value string")
    resolved = spark.createDataFrame([("p", "Tool")], "process_id string, pipeline_name string")
    rows = summaries.combine_summaries(lines, attrs, resolved).collect()
    assert len(rows) == 5 and {(r.run_accession, r.sample_accession, r.pipeline_name) for r in rows} == {("R1", None, "Tool")}
