"""Legal-case XML, decoded and parsed strictly, in Arrow batches.

Spark's own XML functions accept text after the root element, leave CDATA as
markup and read every file as UTF-8. A case file counts only if it is one
well-formed document in its own encoding, so the standard XML parser reads it.
"""

from __future__ import annotations

import re
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

# Encodings by the first bytes of a file: byte order marks, then UTF-16 without one.
_SIGNATURES = {
    b"\xef\xbb\xbf": "utf-8-sig",
    b"\xff\xfe": "utf-16",
    b"\xfe\xff": "utf-16",
    b"<\0": "utf-16-le",
    b"\0<": "utf-16-be",
}
_DECLARED = re.compile(rb"""<\?xml\s[^>]*?\sencoding\s*=\s*["']([A-Za-z][\w.-]*)["']""")

# Parts of a case by their path under the root element, which may have any name.
_PARTS = {
    ("name",): "name",
    ("AustLII",): "url",
    ("catchphrases", "catchphrase"): "catchphrases",
    ("sentences", "sentence"): "sentences",
}
CASE_TYPE = StructType().add("name", "string").add("url", "string")
for _part in ("catchphrases", "sentences", "sentence_ids"):
    CASE_TYPE.add(_part, ArrayType(StringType()))


def decode_xml(content: bytes) -> str | None:
    """A file's text by its byte order mark, else its declared encoding, else UTF-8; None if the bytes don't fit."""
    encoding = next((name for start, name in _SIGNATURES.items() if content.startswith(start)), None)
    if encoding is None:
        declared = _DECLARED.match(content)
        encoding = declared[1].decode() if declared else "utf-8"
    try:
        return content.decode(encoding)
    except (UnicodeError, LookupError):
        return None


def case_parts(xml: str | None) -> dict | None:
    """The character content of a case's parts, in document order; None unless ``xml`` is one well-formed document."""
    found: dict[str, list[list[str]]] = {part: [] for part in _PARTS.values()}
    ids: list[str | None] = []
    path: list[str] = []

    def start(tag: str, attributes: dict[str, str]) -> None:
        path.append(tag)
        part = _PARTS.get(tuple(path[1:4]))
        if part and len(path) < 4:
            found[part].append([])
            if part == "sentences":
                ids.append(attributes.get("id"))

    def text(data: str) -> None:
        part = _PARTS.get(tuple(path[1:2])) or _PARTS.get(tuple(path[1:3]))
        if part:
            found[part][-1].append(data)

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = start
    parser.EndElementHandler = lambda tag: path.pop()
    parser.CharacterDataHandler = text
    try:
        parser.Parse(xml or "", True)
    except expat.ExpatError:
        return None
    texts = {part: ["".join(pieces) for pieces in items] for part, items in found.items()}
    return texts | {"name": "".join(texts["name"]), "url": "".join(texts["url"]), "sentence_ids": ids}


@F.arrow_udf(StringType())
def decoded_xml(content: pa.Array) -> pa.Array:
    """``decode_xml`` over a binary column."""
    return pa.array([decode_xml(value.as_py()) for value in content], pa.string())


@F.arrow_udf(CASE_TYPE)
def parse_case_xml(xml: pa.Array) -> pa.Array:
    """``case_parts`` over a text column; NULL for malformed documents."""
    return pa.array([case_parts(value.as_py()) for value in xml], to_arrow_type(CASE_TYPE))


def case_id(file_name: Column) -> Column:
    """The case id: the file name up to its first dot (all of it if none)."""
    return F.substring_index(file_name, ".", 1)
