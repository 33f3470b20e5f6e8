"""Whole JSON documents flattened, with numbers as they are spelled."""

from __future__ import annotations

import json

from pantry.operators.flatten import flatten_documents


def test_parents_expand_at_every_depth(spark):
    # Made-up documents: nested parents, an empty one, one that is no object, skipped fields.
    docs = [
        (1, '{"code": 1.50, "product": {"name": "a\\nb", "grades": {"fr": 1e1, "packagings": 3}, "list": [1.0, null]}, "scores": {}, "grades": "x"}'),
        (2, '{"a": NaN, "b": true, "c": null, "_keywords": ["x"], "d": "\\ud800"}'),
        (3, "[1]"),
        (4, '{"cut": '),
        (5, None),
        (6, "{}"),
    ]
    rows = flatten_documents(spark.createDataFrame(docs, "id long, body string"), "id", "body", ("product", "grades", "scores")).collect()
    got = {r["id"]: [tuple(f) for f in r["fields"]] for r in rows}
    assert got == {
        1: [("code", "1.50", None), ("product_name", "a\nb", None), ("product_grades_fr", "1e1", None), ("product_list", None, "[1.0,null]")],
        2: [("a", "NaN", None), ("b", "true", None), ("c", None, None), ("d", "?", None)],
        6: [],
    }
    assert json.loads(next(r["record"] for r in rows if r["id"] == 1)) == {"code": 1.5, "product_name": "a\nb", "product_grades_fr": 10.0, "product_list": [1.0, None]}
