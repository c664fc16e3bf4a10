"""Flatten JSON of unknown schema into long-format rows, and expand those into wide tables.

These operators depend on the document order of object fields, at any depth, which Spark's variant type does not
preserve. Each document is therefore traversed in Python, in Arrow batches; Spark explodes and groups the result.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import repeat
from json.scanner import py_make_scanner
from types import NoneType
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    explode,
    from_json,
    inline_outer,
    map_keys,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

_CELLS = MapType(StringType(), StringType())
_TYPED_PATH = StructType().add("json_path", StringType()).add("json_type", StringType())
_ESCAPE = re.compile(
    r"\\\\|\\ud[89ab]\w\w\\ud[c-f]\w\w|(?P<lone>\\ud[89a-f][0-9a-f]{2})", re.IGNORECASE
)


class _RawNumber(str):
    """A JSON number stored as its original text."""


_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    _RawNumber: "number",
    bool: "boolean",
    NoneType: "null",
}


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _to_json_text(value: Any) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                [
                    f"{_to_json_text(key)}:{_to_json_text(item)}"
                    for key, item in value.items()
                ]
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join([_to_json_text(item) for item in value]) + "]"
    return (
        value
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _text(value: Any) -> str | None:
    return value if value is None or isinstance(value, str) else _to_json_text(value)


def _flatten_leaves(root: Any) -> dict[str, str | None]:
    """Return leaf values keyed by name, in document order.

    The stack has one entry per object or array being traversed: its item iterator, its key if it is an array,
    and the length of the part of ``suffix`` contributed by enclosing arrays.
    """
    leaves: dict[str, str | None] = {}
    stack = [(iter([("", root)]), None, 0)]
    suffix = ""
    while stack:
        items, array_key, parent_suffix_length = stack[-1]
        suffix = parent_suffix = suffix[len(suffix) - parent_suffix_length :]
        for key, value in items:
            if array_key is not None:
                key, suffix = array_key, f"_{key}{parent_suffix}"
            if isinstance(value, str):
                leaves[key + suffix] = value
            elif isinstance(value, dict):
                stack.append((iter(value.items()), None, len(suffix)))
                break
            elif isinstance(value, list):
                stack.append((enumerate(value, 1), key, len(suffix)))
                break
            else:
                leaves[key + suffix] = _text(value)
        else:
            stack.pop()
    return leaves


def _flatten_records(root: Any) -> list[dict[str, str | None]]:
    records = list(root.values())[:1] if isinstance(root, dict) else root
    return (
        [_flatten_leaves(record) for record in records]
        if isinstance(records, list)
        else []
    )


def _iter_dotted_fields(record: dict) -> Iterator[tuple[str, Any]]:
    """Yield the fields of a record and its nested objects as (dotted name, value) pairs, in document order."""
    stack, prefix = [(iter(record.items()), 0)], ""
    while stack:
        fields, prefix_length = stack[-1]
        prefix = prefix[:prefix_length]
        for key, value in fields:
            if isinstance(value, dict):
                prefix += f"{key}."
                stack.append((iter(value.items()), len(prefix)))
                break
            yield prefix + key, value
        else:
            stack.pop()


def _collect_typed_paths(root: Any) -> list[tuple[str, str]]:
    typed_paths = {("$", "", type(root))}
    stack = [("$", root)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            typed_paths.update(
                zip(repeat(f"{path}."), value, map(type, value.values()))
            )
            stack += [
                (f"{path}.{key}", item)
                for key, item in value.items()
                if not isinstance(item, str)
            ]
        elif isinstance(value, list):
            typed_paths.update(zip(repeat(path), repeat("[]"), map(type, value)))
            stack += zip(repeat(f"{path}[]"), value)
    return list(
        {
            (parent + segment, _JSON_TYPES[value_type])
            for parent, segment, value_type in typed_paths
        }
    )


def _create_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(
        parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=_reject_constant
    )


def _visit_deep(text: str, visitor: Callable[[Any], Any]) -> Any:
    """Visit a document too deep for the C decoder, using the pure-Python scanner, whose frames live on the heap."""
    decoder = _create_decoder()
    original_limit = sys.getrecursionlimit()
    decoder.scan_once = py_make_scanner(decoder)
    sys.setrecursionlimit(original_limit + 2 * (text.count("{") + text.count("[")))
    try:
        return visitor(decoder.decode(text))
    except ValueError:
        return None
    finally:
        sys.setrecursionlimit(original_limit)


def _apply_json_visitor(
    document: Column | str, visitor: Callable[[Any], Any], return_type: DataType
) -> Column:
    """Apply ``visitor`` to each decoded document; return null for text that is not exactly one JSON value."""
    arrow_type = to_arrow_type(return_type)

    def visit_batch(texts: pa.Array) -> pa.Array:
        decoder = _create_decoder()

        def visit_document(text: str) -> Any:
            if "\\ud" in text or "\\uD" in text:
                # An unpaired surrogate cannot be encoded as UTF-8; Spark's own parser also reads it as "?".
                text = _ESCAPE.sub(
                    lambda escape: "?" if escape["lone"] else escape[0], text
                )
            try:
                return visitor(decoder.decode(text))
            except ValueError:
                return None
            except RecursionError:
                return _visit_deep(text, visitor)

        # Polling a study returns many identical response bodies, so parse each distinct body once per batch.
        encoded = texts.dictionary_encode()
        results = [visit_document(text) for text in encoded.dictionary.to_pylist()]
        return pa.array(results, arrow_type).take(encoded.indices)

    return arrow_udf(visit_batch, return_type)(document)


def extract_leaves(document: Column | str) -> Column:
    """Flatten a document's scalar values, including nulls, into a map of strings.

    A leaf is named by its nearest object key, plus ``_`` and its 1-based index for each enclosing array,
    innermost first: ``{"v":[{"ph":[7,8]}]}`` gives ``ph_1_1`` and ``ph_2_1``. Duplicate names keep the last value.
    """
    return _apply_json_visitor(document, _flatten_leaves, _CELLS)


def select_leaves(document: Column | str, names: Sequence[str]) -> Column:
    """Return the named leaves as a single-struct array for ``inline``, or null for invalid JSON.

    Leaves are named as in :func:`extract_leaves`.
    """

    def project_leaves(root: Any) -> list[tuple]:
        return [tuple(map(_flatten_leaves(root).get, names))]

    return _apply_json_visitor(
        document, project_leaves, ArrayType(_string_schema(names))
    )


def extract_leaf_records(document: Column | str) -> Column:
    """Return an array of :func:`extract_leaves` maps: one per array element, or one for an object's first field."""
    return _apply_json_visitor(document, _flatten_records, ArrayType(_CELLS))


def extract_dotted_records(
    document: Column | str, envelope: str, without: Iterable[str] = ()
) -> Column:
    """Flatten an array of records, top-level or under ``envelope``, into one map per element (null for non-objects).

    Nested objects are flattened into dotted names such as ``committee.chair.ln``; arrays are kept as JSON strings.
    Fields named in ``without`` are excluded.
    """
    excluded_fields = set(without)

    def flatten_record(record: dict) -> dict[str, str | None]:
        return {
            name: _text(value)
            for name, value in _iter_dotted_fields(record)
            if name not in excluded_fields
        }

    def normalize(root: Any) -> list | None:
        records = root.get(envelope) if isinstance(root, dict) else root
        if not isinstance(records, list):
            return None
        return [
            flatten_record(record) if isinstance(record, dict) else None
            for record in records
        ]

    return _apply_json_visitor(document, normalize, ArrayType(_CELLS))


def extract_typed_paths(document: Column | str) -> Column:
    """Return a document's distinct (``json_path``, ``json_type``) pairs, with paths such as ``$.data[].name``."""
    return _apply_json_visitor(document, _collect_typed_paths, ArrayType(_TYPED_PATH))


def expand_map_column(df: DataFrame, map_col: str) -> DataFrame:
    """Replace ``map_col`` with one column per key found in any row. Scans ``df`` twice."""
    keys = (
        df.select(explode(map_keys(map_col)).alias("key"))
        .distinct()
        .toArrow()["key"]
        .to_pylist()
    )
    names = _resolve_column_names(sorted(keys), taken=df.columns)
    if not names:
        return df.drop(map_col)
    # Looking up every column in every row's map would be quadratic; a JSON round trip assigns each entry once.
    corrupt_record_col = "_" * (1 + max(map(len, names)))
    record = from_json(
        to_json(map_col),
        _string_schema(names),
        {"columnNameOfCorruptRecord": corrupt_record_col},
    )
    return df.select(
        "*", inline_outer(array(record.cast(_string_schema(names.values()))))
    ).drop(map_col)


def _string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _resolve_column_names(keys: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    """Map each key to a column name, appending underscores on collision. Spark names are case-insensitive."""
    used_names = {"", *map(str.lower, taken)}
    names = {}
    for key in keys:
        name = key
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names[key] = name
    return names
