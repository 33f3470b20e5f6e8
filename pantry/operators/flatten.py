"""Flattening nested objects of product records one level."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.schema import FLATTEN_SKIP
from pantry.sources.records import as_written, parse_object, value_text


class Number(str):
    """A JSON number as it is spelled."""


def json_text(value) -> str:
    """A parsed JSON value as text again, numbers as they were spelled."""
    if isinstance(value, Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return json.dumps(value)


def flat_fields(record: dict, parents: Sequence[str], skip: Sequence[str], prefix: str = "") -> Iterator[tuple[str, object]]:
    """(name, value) of each field. A field named in ``parents`` gives way to the fields of
    its object, named parent_child; one named in ``skip`` is left out."""
    for name, value in record.items():
        if name in skip:
            continue
        if name not in parents:
            yield prefix + name, value
        elif isinstance(value, dict):
            yield from flat_fields(value, parents, skip, f"{prefix}{name}_")


FLAT_FIELD = "struct<column:string,value:string,json:string>"


def flatten_documents(docs: DataFrame, key: str, body: str, parents: Sequence[str], skip: Sequence[str] = FLATTEN_SKIP) -> DataFrame:
    """Flattens whole JSON objects: (key, fields, record) for each text of ``body`` that is
    one, other texts give no row.

    ``fields`` lists column, value and json of each field (see :func:`flat_fields`): value is
    the text of a string, number or truth value, json that of an object or array. ``record`` is
    the flat object as JSON. Numbers keep their spelling, which Spark's own parser changes, so
    texts are parsed in Python, a batch at a time."""
    text_type = pa.string()
    fields_type = pa.list_(pa.struct([("column", text_type), ("value", text_type), ("json", text_type)]))

    def clean(text: str) -> str:
        return text.encode("utf-8", "replace").decode()  # half of a surrogate pair has no UTF-8

    def field(name: str, value) -> dict:
        nested = isinstance(value, (dict, list))
        plain = None if nested or value is None else clean(value) if isinstance(value, str) else json.dumps(value)
        return {"column": clean(name), "value": plain, "json": json_text(value) if nested else None}

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, fields, records = [], [], []
            for k, text in zip(batch[0], batch[1].to_pylist()):
                try:
                    record = json.loads(text or "", parse_float=Number, parse_int=Number, parse_constant=Number)
                except ValueError:
                    continue
                if isinstance(record, dict):
                    flat = list(flat_fields(record, parents, skip))
                    keys.append(k.as_py())
                    fields.append([field(*f) for f in flat])
                    records.append(json_text(dict(flat)))
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch[0].type), pa.array(fields, fields_type), pa.array(records, text_type)], [key, "fields", "record"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, body).mapInArrow(flatten, f"`{key}` {kind}, fields array<{FLAT_FIELD}>, record string")


def child_object(obj: Column, parent: str) -> Column:
    """The parent's value as a key -> text map, or NULL when it is NULL, absent or not an
    object."""
    return parse_object(F.try_element_at(obj, F.lit(parent)))


def flatten_long(df: DataFrame, obj_col: str, parents: Sequence[str], keep: Sequence[str], skip: Sequence[str] = FLATTEN_SKIP) -> DataFrame:
    """(kept columns, column, value) with one row per child key of each listed object:
    ``column`` is parent_child and ``value`` the child's text. Skip-listed parents give
    nothing. Column names depend on the data, so the long form is the general result."""
    obj = F.col(obj_col)

    def entry_of(parent: str):
        return lambda e: F.struct(F.concat(F.lit(parent + "_"), e["key"]).alias("column"), as_written(e["value"]).alias("value"))

    parts = [F.transform(F.map_entries(child_object(obj, p)), entry_of(p)) for p in parents if p not in skip]
    entries = F.flatten(F.array(*[F.coalesce(x, F.array().cast("array<struct<column:string,value:string>>")) for x in parts]))
    keep = [F.col(k) if isinstance(k, str) else k for k in keep]
    exploded = df.select(*keep, F.explode(entries).alias("_e"))
    return exploded.select(*[c for c in exploded.columns if c != "_e"], "_e.column", "_e.value")


def flatten_columns(df: DataFrame, obj_col: str, wanted: dict[str, str], keep: Sequence[str], as_type: str = "double") -> DataFrame:
    """Wide form for known child columns: ``wanted`` maps output name parent_child to
    (parent, child) as 'parent.child'. Numbers, quoted or bare, are cast to ``as_type``."""
    obj = F.col(obj_col)
    cols = []
    for name, path in wanted.items():
        parent, child = path.split(".", 1)
        cols.append(value_text(child_object(obj, parent), child).try_cast(as_type).alias(name))
    return df.select(*keep, *cols)
