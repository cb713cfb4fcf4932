import os

import pytest

from bramble.sources.text import read_incidents_csv, read_numeric_lines, read_page_lines


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_page_lines_are_numbered_in_file_order(spark, scratch):
    # The first location has the smallest file and sorts last; a name needs percent-encoding.
    _write(f"{scratch}/z/a.txt", "first\r\n\n")
    _write(f"{scratch}/b/10.txt", "".join(f"ten {n}\n" for n in range(400)))
    _write(f"{scratch}/b/2 é+%.txt", "  \rfirst\nno line end")
    df = read_page_lines(spark, [f"{scratch}/z", f"{scratch}/b"])
    expected = ["first", "", *[f"ten {n}" for n in range(400)], "  ", "first", "no line end"]
    assert sorted(map(tuple, df.collect())) == list(enumerate(expected, start=1))


def test_page_lines_of_files_read_in_many_parts(spark, scratch):
    lines = [f"page {n} " + "x" * (n % 40) for n in range(3000)]
    _write(f"{scratch}/dump/1.txt", "\n".join(lines[:2000]) + "\n")
    _write(f"{scratch}/dump/2.txt", "\n".join(lines[2000:]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = sorted(map(tuple, read_page_lines(spark, f"{scratch}/dump").collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == list(enumerate(lines, start=1))


def test_numeric_files_of_one_name_take_the_name_of_their_folder(spark, scratch):
    _write(f"{scratch}/one/data.csv", "1,2\n\n")
    _write(f"{scratch}/two words/data.csv", "3,4\r5,6")
    named = {f"{scratch}/one": "north/data.csv", f"{scratch}/two words": "süd/data.csv"}
    rows = read_numeric_lines(spark, named).collect()
    assert sorted((r.file, r.line) for r in rows) == [
        ("north/data.csv", ""), ("north/data.csv", "1,2"), ("süd/data.csv", "3,4"), ("süd/data.csv", "5,6")]
    assert len({r.line_id for r in rows}) == 4


def test_numeric_lines_keep_file_names(spark, scratch):
    with open(os.path.join(scratch, "yx.csv"), "w", encoding="utf-8") as fh:
        fh.write("1,2,3\n4,5,6\r\n")
    rows = read_numeric_lines(spark, os.path.join(scratch, "yx.csv")).collect()
    assert [r.file.endswith(f"{scratch}/yx.csv") for r in rows] == [True, True]
    # The text reader ends lines at \n, \r\n or \r, so no carriage return survives.
    assert sorted(r.line for r in rows) == ["1,2,3", "4,5,6"]


def test_incident_csv_with_doubled_quotes(spark, scratch):
    header = "PdId,IncidntNum,Dates,Category,Descript,DayOfWeek,PdDistrict,Resolution,Address,X,Y,LoadedAt"
    # A made-up export row whose description holds a doubled quote and a comma.
    row = '1,1,2024-01-01 10:00:00,THEFT,"SAID ""HI"", LEFT",Monday,CENTRAL,NONE,1 Block of A ST,-122.4,37.7,2024-01-01 11:00:00'
    with open(os.path.join(scratch, "inc.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + row + "\n")
    got = read_incidents_csv(spark, os.path.join(scratch, "inc.csv")).first()
    assert got.Descript == 'SAID "HI", LEFT'
    assert got.X == -122.4 and got.Category == "THEFT"
    with open(os.path.join(scratch, "bad.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + row.replace("-122.4", "west") + "\n")
    with pytest.raises(Exception, match="MALFORMED|west"):
        read_incidents_csv(spark, os.path.join(scratch, "bad.csv")).collect()


HEADER = "PdId,IncidntNum,Dates,Category,Descript,DayOfWeek,PdDistrict,Resolution,Address,X,Y,LoadedAt\n"


def test_incident_csv_keeps_every_value(spark, scratch):
    # Made-up export rows: line breaks, backslashes, outer spaces, and empty text beside nulls.
    _write(f"{scratch}/odd/1.csv", HEADER
           + '1,1,2024-01-01T10:00:00.000001Z,THEFT,"a\r\nb\n,""c\\",,"",\\N, edge ,-122.4000000000001,1.0E-5,2024-01-01T11:00:00+01:00\n')
    _write(f"{scratch}/odd/2.csv", HEADER)
    row, = read_incidents_csv(spark, f"{scratch}/odd").collect()
    assert (row.Descript, row.DayOfWeek, row.PdDistrict, row.Resolution, row.Address) == ('a\r\nb\n,"c\\', None, "", "\\N", " edge ")
    assert (row.X, row.Y) == (-122.4000000000001, 1e-5)
    instants = read_incidents_csv(spark, f"{scratch}/odd").selectExpr("unix_micros(Dates)", "unix_micros(LoadedAt)").first()
    assert tuple(instants) == (1704103200000001, 1704103200000000)


@pytest.mark.parametrize("record", [
    "1,1,2024-01-01 10:00:00,THEFT,a,Monday,CENTRAL,NONE,b,1.0,2.0",
    "1,1,2024-01-01 10:00:00,THEFT,a,Monday,CENTRAL,NONE,b,1.0,2.0,2024-01-01 10:00:00,more",
    "1,1,yesterday,THEFT,a,Monday,CENTRAL,NONE,b,1.0,2.0,2024-01-01 10:00:00",
    "one,1,2024-01-01 10:00:00,THEFT,a,Monday,CENTRAL,NONE,b,1.0,2.0,2024-01-01 10:00:00",
])
def test_unreadable_incident_records_stop_the_job(spark, scratch, record):
    _write(f"{scratch}/bad.csv", HEADER + record + "\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_incidents_csv(spark, f"{scratch}/bad.csv").collect()
