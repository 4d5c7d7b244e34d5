"""Sources and sinks: CSV loaders and writers, text lines, the REST page
source on recorded fetches, and the workbook reader. All files are made up
for the tests and written to a temporary folder."""

from __future__ import annotations

import json
import os
import zipfile

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit import jobs
from ledgerkit.plans import landing
from ledgerkit.sources import files, rest, workbooks
from ledgerkit.sources.landing import read_text_lines
from ledgerkit.sources.tables import PAYMENT_COLUMNS

USERS = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                      T.StructField("birth", T.StringType())])


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_typed_load_keeps_bad_rows(spark, tmp_path):
    _write(tmp_path / "t.csv", 'identifier;nom;naix\n1;"Ana ""A""";Oct 30, 1990\nx;Bad;\n3;;\n')
    df = files.load_csv_typed(spark, str(tmp_path / "t.csv"), USERS, sep=";")
    rows = sorted(df.collect(), key=lambda r: str(r.id))
    assert [(r.id, r.name) for r in rows] == [(1, 'Ana "A"'), (3, None), (None, "Bad")]
    assert [r._corrupt_record for r in rows] == [None, None, "x;Bad;"]


def test_tagged_load_and_null_tokens(spark, tmp_path):
    _write(tmp_path / "american_users.csv", "id,name,birth\n1,Ann,NA\n2,Bo,1990\n")
    _write(tmp_path / "european_users.csv", "id,name,birth\n2,Bo,n/d\n3,Cy,1985\n")
    df = files.load_csv_tagged(spark, str(tmp_path / "*_users.csv"), USERS,
                               {"american_users.csv": "American", "european_users.csv": "European"}, "region")
    got = sorted((r.id, r.region, r.source_file) for r in df.collect())
    assert got == [(1, "American", "american_users.csv"), (2, "American", "american_users.csv"),
                   (2, "European", "european_users.csv"), (3, "European", "european_users.csv")]
    nulls = files.read_csv(spark, str(tmp_path / "*_users.csv"), USERS, null_values=["NA", "n/d"])
    assert nulls.filter(F.col("birth").isNull()).count() == 2


def test_star_load_from_files(spark, tmp_path):
    # All rows are made up for the test.
    text = dict.fromkeys(PAYMENT_COLUMNS, "") | {"id": "p1", "loaded_at": "2024-01-02T00:00:01", "amount": "1.50"}
    rows = [text | {"channel": '""', "device_type": '" a;""b""\nc "'}, text | {"loaded_at": "2024-01-01T00:00:00", "amount": "n/d"},
            text | {"loaded_at": "2024-01-03T00:00:00", "amount": "9"}]
    _write(tmp_path / "payments.csv", "\n".join([";".join(PAYMENT_COLUMNS), *(";".join(r.values()) for r in rows)]) + "\n")
    _write(tmp_path / "cards.csv", "a,b,c,d,e,f,g,h,i,j,k\nCcU-1,7,,,0012,,,,,,Y\nCcU-2,x,,,,,,,,,\n")
    _write(tmp_path / "merchants.csv", "a,b,c,d,e,f,g,h,i\nb-1,Shop,,,,,,,\n")
    (tmp_path / "cardholders").mkdir()
    for name in ("american_users.csv", "european_users.csv"):
        _write(tmp_path / "cardholders" / name, "a,b,c,d,e,f,g,h,i,j,k,l,m\n7,Ann,,,,,,,,,,,\n")
    loaded = jobs.load_star_files(spark, str(tmp_path))
    (row,) = loaded.collect()
    assert (row.id, str(row.amount), row.channel, row.device_type, row.campaign_id) == ("p1", "1.50", "", ' a;"b"\nc ', None)
    root = loaded.inputFiles()[0].split("/payments/")[0]
    read = lambda name: spark.read.parquet(f"{root}/{name}")
    assert sorted((r.table, r.file, r.unreadable) for r in read("rejected").collect()) == [
        ("cards", "cards.csv", ["user_id"]), ("payments", "payments.csv", ["amount"])]
    assert [(r.id, r.region) for r in read("cardholders").collect()] == [(7, "American")]
    assert [(r.id, r.pin) for r in read("cards").collect()] == [("CcU-1", "0012")]
    assert read("payments").filter("load_status = 'skipped'").count() == 1


def test_latin1_csv(spark, tmp_path):
    _write(tmp_path / "c.csv", "ciutat,index\nMàlaga,71.5\n", encoding="latin-1")
    df = files.read_csv(spark, str(tmp_path / "c.csv"), "ciutat string, index double", encoding="ISO-8859-1")
    assert [tuple(r) for r in df.collect()] == [("Màlaga", 71.5)]


def test_csv_round_trip_and_groups(spark, tmp_path):
    df = spark.createDataFrame([(1, "a,b", "G1", [1, 2]), (2, 'q"x', None, None), (3, "c", "G1", [3])],
                               "id int, txt string, grp string, arr array<int>")
    out = files.write_csv(df, str(tmp_path / "plain"))
    back = spark.read.option("header", True).option("escape", '"').schema(
        "id int, txt string, grp string, arr string").csv(out)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a,b", "G1", "[1,2]"), (2, 'q"x', None, None),
                                                         (3, "c", "G1", "[3]")]
    files.write_csv_by_group(df, "grp", str(tmp_path / "groups"))
    folders = sorted(p for p in os.listdir(tmp_path / "groups") if p.startswith("group="))
    assert folders == ["group=G1", "group=__HIVE_DEFAULT_PARTITION__"]


def test_files_by_group_follow_the_size_of_the_groups(spark, tmp_path):
    rows = spark.range(200_000).repartition(20).selectExpr(
        "IF(id % 100 < 90, 'large', concat('small ', id % 10)) AS grp", "sha(cast(id AS string)) AS value")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "2m")
    try:
        files.write_csv_by_group(rows, "grp", str(tmp_path / "groups"))
    finally:
        spark.conf.set(size, before)
    count = {p.name[len("group="):]: len(list(p.glob("*.csv"))) for p in (tmp_path / "groups").glob("group=*")}
    assert count.pop("large") > 1 and len(count) == 10 and set(count.values()) == {1}
    assert spark.read.option("header", True).csv(str(tmp_path / "groups")).count() == 200_000


def test_text_lines_numbering(spark, tmp_path):
    _write(tmp_path / "a.txt", "one\r\ntwo\r\n\r\nfour")
    rows = read_text_lines(spark, str(tmp_path / "a.txt")).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "one"), (2, "two"), (3, ""), (4, "four")]


def test_rest_source_on_recorded_fetches(spark, sf001, tmp_path):
    lines = pd.read_parquet(f"{sf001}/landing_lines.parquet")
    api = lines[lines.file_name.str.startswith("api/")].sort_values(["file_name", "line_no"])
    recorded = tmp_path / "fetches.jsonl"
    _write(recorded, "\n".join(api.line) + "\n")
    first = json.loads(api.line.iloc[0])
    rest.register(spark)
    pages = (spark.read.format("rest_pages").option("url", first["url"])
             .option("resource_id", first["params"]["resource_id"]).option("limit", 100)
             .option("recorded", str(recorded)).load())
    assert pages.filter(F.col("status") == 200).count() == pages.count() >= 1
    got = landing.records_from_pages(pages)
    want = landing.api_records(spark.createDataFrame(api)).filter(
        F.col("resource_id") == first["params"]["resource_id"])
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def _xlsx(path, header_offset, rows):
    def col(i):
        return chr(65 + i)
    sst = []
    def s(v):
        if v not in sst:
            sst.append(v)
        return sst.index(v)
    xml_rows = []
    for r, row in enumerate([[]] * header_offset + rows):
        cells = "".join(
            f'<c r="{col(j)}{r + 1}" t="s"><v>{s(v)}</v></c>' if isinstance(v, str) else
            f'<c r="{col(j)}{r + 1}"><v>{v}</v></c>' for j, v in enumerate(row) if v is not None)
        xml_rows.append(f'<row r="{r + 1}">{cells}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      f'<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(
            f"<si><t>{v}</t></si>" for v in sst) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(xml_rows)}'
                                               "</sheetData></worksheet>")


def test_workbook_cells(spark, tmp_path):
    # Made-up employee rows for the test.
    _xlsx(tmp_path / "a.xlsx", 3, [[None, "Nom", "Salari"], [0, "Anna", "2.150 €"], [1, "Pau", 1800]])
    _xlsx(tmp_path / "b.xlsx", 3, [[None, "Nom", "Salari"], [0, "Joan", None]])
    cells = workbooks.read_workbook_cells(spark, str(tmp_path), header_row=3)
    table = workbooks.cells_to_table(cells, ["Unnamed: 0", "Nom", "Salari"])
    got = sorted((r.workbook, r.row_index, r["Nom"], r["Salari"]) for r in table.collect())
    assert got == [("a.xlsx", 0, "Anna", "2.150 €"), ("a.xlsx", 1, "Pau", "1800"), ("b.xlsx", 0, "Joan", None)]


def test_json_rules_and_create_table(spark, tmp_path):
    from ledgerkit.sources import schemas
    from ledgerkit.sources.landing import read_json_rules
    # A made-up policy document for the test.
    _write(tmp_path / "policy.json", '{\n  "a": {"x": 0.5,\n   "y": 1},\n  "b": {"z": 0.0}\n}\n')
    got = sorted(tuple(r) for r in read_json_rules(spark, str(tmp_path / "policy.json")).collect())
    assert got == [("a", "x", 0.5), ("a", "y", 1.0), ("b", "z", 0.0)]
    t = schemas.create_table(spark, str(tmp_path / "payments"), schemas.PAYMENTS)
    assert t.count() == 0 and t.schema.simpleString() == spark.createDataFrame([], schemas.PAYMENTS).schema.simpleString()
