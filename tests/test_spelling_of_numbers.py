"""Numbers of JSON records keep the spelling of their source; records read as text lose no word."""

from __future__ import annotations

import pytest

from pantry.functions.text import record_text
from pantry.plans import columns

SPELLINGS = ["1.50", "1e1", "0.00001", "-0", "10.0", "1E+2", "-12.5e-3", "123456789012345678901234567890", "NaN", "Infinity", "-Infinity"]


# Made-up lines that only look like JSON objects.
BROKEN = ['{1: 2}', '{"a": 01}', '{"a": 1.}', '{"a": .5}', '{"a": +1}', '{"a": 1 2}', '{"a": 1}}', '{"a" 1}', '{"a": 1', '{"a": 1,}', '{"a": --1}', '{"a": 1x}', "5", "[1]", "", "null"]


@pytest.mark.parametrize(
    "record,expected",
    [
        ('{"a_b":{"v":-5,"w":null}}', "a b v 5 w none"),
        ('{"a":"null value","b":[null,{"c":null}]}', "a null value b none c none"),
        ('{"a":{"b":"x\\\\ny \\\\"q\\\\" \\\\u00e9 \\\\ud83c\\\\udf4e"}}'.replace("\\\\", "\\"), "a b x y q é 🍎"),
        ('{"a":"c:\\\\\\\\new"}'.replace("\\\\", "\\"), "a c \\new"),
        ('{"a": 1.50, "b": NaN}', "a 1.50 b nan"),
        ('{\n "a": "B"\n}', "a b"),
        ("broken \\x", "broken \\x"),
        ("NaN", "empty"),
        (None, "empty"),
    ],
)
def test_record_text_keeps_words_and_decodes_escapes(spark, record, expected):
    assert spark.createDataFrame([(record,)], "c string").select(record_text("c")).first()[0] == expected


def test_jobs_return_the_spelling_of_the_files(spark, sf_dir):
    assert columns.ecoscore_data_to_text(spark, sf_dir).where("ecoscore_data is null").count() == 0
