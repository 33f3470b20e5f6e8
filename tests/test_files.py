"""Files of other programs: comma-separated prediction lines and folders of JSON documents."""

from __future__ import annotations

import csv
import json
import re
from datetime import datetime

import pytest

from pantry.plans import predictions
from pantry.sources.delimited import import_lines


def expected_row(line: str) -> tuple | None:
    """A line read by the csv module, None if it is bad."""
    try:
        (fields,) = csv.reader([line], strict=True)
        code, when, name, stores, nova, *numbers = fields
        score, predicted = (None if n.lower() in ("", "nan") else float(n) for n in numbers)
        time = datetime.fromisoformat(when).replace(tzinfo=None) if when else None
        return (code, time, *(x or None for x in (name, stores, nova)), score, predicted) if code else None
    except (ValueError, csv.Error):
        return None


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_prediction_lines_match_the_csv_module(request, spark, folder):
    path = request.getfixturevalue(folder)
    lines = {r.line_no: r.line for r in spark.read.parquet(f"{path}/prediction_lines.parquet").collect()}
    header = ",".join(predictions.PREDICTION_FIELDS)
    want = {k: expected_row(line) for k, line in lines.items() if line != header}
    found = {r.line_no: tuple(r)[1:] for r in predictions.import_prediction_file(spark, path).collect()}
    assert found == {k: row for k, row in want.items() if row}


def test_bad_lines_are_kept_as_they_are(spark, tmp_path):
    # Made-up lines, most of them damaged on purpose.
    good = ['a,1,2020-01-01T00:00:00Z', '"a,""b""",nan,', 'a b, 1.5 ,2020-01-01 02:00:00.5+02:00', "a,,"]
    bad = ["", ",1,", '"",1,', '"a,1,', "a,1", "a,1,,", "a,x,", "a,1,today", 'a,1,"2020-01-01T00:00:00Z', 'a,"1"2,', "a,1,2020-13-01T00:00:00Z"]
    lines = spark.createDataFrame(list(enumerate([*good, "name,n,t", *bad])), "line_no int, line string")
    rows, apart = import_lines(lines, {"name": "string", "n": "double", "t": "timestamp"}, "name", str(tmp_path / "out"))
    assert [tuple(r)[1:3] for r in rows.orderBy("line_no").collect()] == [("a", 1.0), ('a,"b"', None), ("a b", 1.5), ("a", None)]
    assert str(rows.where("line_no = 2").first().t) == "2020-01-01 00:00:00.500000"
    assert [r.line for r in apart.orderBy("line_no").collect()] == bad
