"""SDMX-style ``GenericData`` messages, each parsed once into nested columns.

A message is stored as one string column. Most of a large message are its very many
small elements, which Python's own XML parser builds in C and this module turns
into whole Arrow columns, a message at a time. Namespace prefixes are ignored (``ns0:``,
``m:`` or ``message:`` all work, declared or not), and so is the case of names.
Entities are decoded and surrounding white space is kept, so labels and
codes stay exact strings (``'07'`` is not ``7``). Of an element that should
occur once, the last one counts. A message that isn't well-formed has no
code lists and no series; what follows its root element doesn't matter.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from statweave.tables import spread

# Executors run this module's parser; shipping it by value means they need
# only PySpark and its libraries installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CODE_LISTS = "array<struct<id: string, codes: array<struct<code: string, label: string>>>>"
_PAIRS = "array<struct<concept: string, value: string>>"
SERIES = f"array<struct<key: {_PAIRS}, attrs: {_PAIRS}, obs: array<struct<time: string, value_text: string>>>>"


def root_element(body: str | None) -> ET.Element | None:
    """The root element of a message, or None if the message isn't well-formed up to its end."""
    built = ET.TreeBuilder()
    parser = ET.XMLParser(target=built)
    try:
        parser.feed(body or "")
        parser.close()
    except ET.ParseError:
        return _lenient_root(body or "")
    return built.close()


def _lenient_root(body: str) -> ET.Element | None:
    """As ``root_element``, but prefixes needn't be declared, and anything may follow the root. That is slower."""
    built, parents, complete = ET.TreeBuilder(), [], False

    def start(name: str, attributes: dict[str, str]) -> None:
        parents.append(built.start(name, attributes))

    def end(name: str) -> None:
        nonlocal complete
        built.end(name)
        parents.pop()
        complete = complete or not parents

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, built.data
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        if not complete:
            return None
    return built.close()


class _Names(dict):
    """Names without namespace or prefix, in lower case."""

    def __missing__(self, name: str) -> str:
        self[name] = short = name.rpartition("}")[2].rpartition(":")[2].lower()
        return short


def _attribute(e: ET.Element, name: str, names: _Names) -> str | None:
    value = e.get(name)
    if value is None:
        for k, v in e.items():
            if names[k] == name:
                value = v
    return value


def _text(e: ET.Element) -> str:
    return "".join(e.itertext()) if len(e) else e.text or ""


def _lists(lengths: list[int | None], **columns: list[str | None] | pa.Array) -> pa.ListArray:
    """Lists of structs of the given lengths (None for a null list) from the values of all, one behind another."""
    offsets, end = [], 0
    for n in lengths:
        offsets.append(None if n is None else end)
        end += n or 0
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, pa.string()) for c in columns.values()]
    return pa.ListArray.from_arrays(pa.array([*offsets, end], pa.int32()), pa.StructArray.from_arrays(arrays, names=list(columns)))


def message_columns(body: str | None) -> tuple[pa.ListArray, pa.ListArray]:
    """A message's code lists and series, each as an array with one list."""
    names, top = _Names(), {}
    root = root_element(body)
    for e in root if root is not None else ():
        top[names[e.tag]] = e

    ids, n_codes, codes, labels = [], [], [], []
    for code_list in top.get("codelists", ()):
        if names[code_list.tag] != "codelist":
            continue
        before = len(codes)
        for code in code_list:
            if names[code.tag] == "code":
                label = None
                for e in code:
                    if names[e.tag] == "description":
                        label = _text(e)
                codes.append(_attribute(code, "value", names))
                labels.append(label if label and label.strip(" \t\r\n") else None)
        ids.append(_attribute(code_list, "id", names))
        n_codes.append(len(codes) - before or None)

    n_obs, times, values = [], [], []
    pairs = {"serieskey": ([], [], []), "attributes": ([], [], [])}
    for series in top.get("dataset", ()):
        if names[series.tag] != "series":
            continue
        before, last = len(times), {}
        for e in series:
            name = names[e.tag]
            if name != "obs":
                last[name] = e
                continue
            time = value = None
            for part in e:
                name = names[part.tag]
                if name == "time":
                    time = _text(part)
                elif name == "obsvalue":
                    value = part.get("value") or _attribute(part, "value", names)
            times.append(time)
            values.append(value)
        n_obs.append(len(times) - before)
        for name, (lengths, concepts, found) in pairs.items():
            own = [e for e in last.get(name, ()) if names[e.tag] == "value"]
            lengths.append(len(own))
            concepts.extend(_attribute(e, "concept", names) for e in own)
            found.extend(_attribute(e, "value", names) for e in own)
    key, attrs = (_lists(lengths, concept=concepts, value=found) for lengths, concepts, found in pairs.values())
    return (_lists([len(ids)], id=ids, codes=_lists(n_codes, code=codes, label=labels)),
            _lists([len(n_obs)], key=key, attrs=attrs, obs=_lists(n_obs, time=times, value_text=values)))


def parse_messages(messages: DataFrame) -> DataFrame:
    """One row per message: its identifiers plus ``code_lists`` and ``series`` arrays."""
    ids = ["message_id", *(c for c in ("request_id", "dataset_id", "fetched_at") if c in messages.columns)]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays([*(row[c] for c in ids), *message_columns(row["body"][0].as_py())], names=[*ids, "code_lists", "series"])

    dealt = spread(messages, "message_id").select(*ids, "body")
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dealt.schema.fields[:-1])
    return dealt.mapInArrow(parse, f"{kept}, code_lists {CODE_LISTS}, series {SERIES}")
