"""CSV text parsing against a plain-Python reading of the same files."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from emberlake.operators import files as file_checks
from emberlake.schemas import DATE_COLUMNS, DOUBLE_COLUMNS, INTEGER_COLUMNS, RAW_COLUMNS, RAW_CSV_COLUMNS
from emberlake.sources import csv_text

HEADER = ",".join(RAW_CSV_COLUMNS)


def _typed(name, text):
    if text is None or text == "":
        return None
    if name in DOUBLE_COLUMNS:
        return float(text) if re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", text) else None
    if name in INTEGER_COLUMNS:
        if not re.fullmatch(r"[+-]?\d+", text):
            return None
        v = int(text)
        return v if -(2**31) <= v < 2**31 else None
    if name in DATE_COLUMNS:
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    return text


def brute_force(files):
    """Rows and corrupt lines by reading each file line by line in Python."""
    rows, corrupt = [], []
    for path, content in files:
        lines = re.split(r"\r?\n", content)
        header = lines[0].split(",")
        country = re.search(r"(?:^|/)country=([^/]*)/", path)
        for number, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            fields = line.split(",")
            values = {}
            bad = len(fields) != 15
            for c in RAW_CSV_COLUMNS:
                text = fields[header.index(c)] if c in header and header.index(c) < len(fields) else None
                values[c] = _typed(c, text)
                if text not in (None, "") and values[c] is None and c not in ("satellite", "instrument", "daynight"):
                    bad = True
            values["country"] = country.group(1) if country and country.group(1) else None
            rows.append(tuple(values[c] for c in RAW_COLUMNS))
            if bad:
                corrupt.append((path, number, line))
    return rows, corrupt


# Invented landed files: reordered header, CRLF, header only, short and malformed lines.
ODD_FILES = [
    ("country=A/modis_2021_A.csv", HEADER + "\n1.5,2,300,1,1,2021-02-03,0007,Terra,MODIS,50,6.1,290,3.5,D,0\n"
     "1.5,2,300,1,1,2021-02-03,0007,Terra,MODIS,50,6.1,290,3.5,D,0\n\n"),
    ("country=B_C/modis_2020_B_C.csv", HEADER.replace("latitude,longitude", "longitude,latitude") +
     "\r\n10,20,n/a,1,1,2021-02-30,04:50,Aqua,MODIS,,6.1,290,3.5,N,9\r\n"),
    ("country=D/modis_2022_D.csv", HEADER + "\n"),
    ("country=E/modis_2019_E_0001.csv", HEADER + "\n-1.25,3e2,301.5,1,1,2022/07/04,2359,T,MODIS,90\n"
     "+1,2,3,4,5,2019-12-31,12345,A,MODIS,1,2,3,4,N,3,extra\n"),
    ("country=Curaçao/modis_2021_Curaçao.csv", HEADER + "\n1,2,3,4,5,2021-01-01,930,,MODIS,7,8,9,10,D,2"),
]


def _compare(spark, files):
    df = spark.createDataFrame(files, "file_path string, content string")
    got = sorted(map(tuple, csv_text.raw_rows(df).collect()), key=repr)
    rows, corrupt = brute_force(files)
    assert got == sorted(rows, key=repr)
    got_bad = sorted(map(tuple, file_checks.corrupt_lines(df).collect()))
    assert got_bad == sorted(corrupt)


def test_odd_files_parse_like_python(spark):
    _compare(spark, ODD_FILES)


def test_header_checks(spark):
    df = spark.createDataFrame(ODD_FILES, "file_path string, content string")
    got = {r.file_path: (r.same_order, r.same_names) for r in csv_text.header_checks(df).collect()}
    assert got["country=A/modis_2021_A.csv"] == (True, True)
    assert got["country=B_C/modis_2020_B_C.csv"] == (False, True)


def test_file_quality_counts_header_only_files(spark):
    df = spark.createDataFrame(ODD_FILES, "file_path string, content string")
    got = {r.file_path: (r.data_rows, r.corrupt_rows, r.rejected_rows, r.clean_rows)
           for r in file_checks.file_quality(df).collect()}
    assert got["country=D/modis_2022_D.csv"] == (0, 0, 0, 0)
    assert got["country=A/modis_2021_A.csv"] == (2, 0, 0, 2)
    assert got["country=B_C/modis_2020_B_C.csv"] == (1, 1, 1, 0)


field = st.one_of(st.sampled_from(["", "1", "-2.5", "3e2", "n/a", "2021-02-03", "2021-02-30", "0930", "x y"]),
                  st.from_regex(r"[0-9]{1,4}(\.[0-9]{1,2})?", fullmatch=True))
line = st.lists(field, min_size=0, max_size=17).map(",".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(line, min_size=0, max_size=6), st.booleans(), st.permutations(RAW_CSV_COLUMNS))
def test_random_files_parse_like_python(spark, lines, crlf, order):
    end = "\r\n" if crlf else "\n"
    content = end.join([",".join(order)] + lines) + end
    _compare(spark, [("country=Z/modis_2021_Z.csv", content)])
