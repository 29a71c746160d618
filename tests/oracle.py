"""Plain-Python versions of the case, entity and search jobs, for small tables.

Each function reads the Parquet tables with pyarrow and computes, row by row,
what the Spark jobs must return. They are slow and simple on purpose.
"""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import regex

RUN = regex.compile(r"[\p{L}\p{N}]+")
CONTROL = re.compile(r"[\x00-\x1f]")
FIELDS = ["id", "name", "url", "catchphrase", "sentence", "person", "location", "organization"]
ENTITY = {"PERSON": "person", "LOCATION": "location", "ORGANIZATION": "organization"}


def rows(folder: Path, table: str) -> list[dict]:
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def strip(text: str) -> str:
    return CONTROL.sub("", text)


def element_text(elem) -> str:
    return "".join(elem.itertext())


def parse_case(xml: str):
    """``(name, url, catchphrases, [(sentence_id, raw)])`` or None when not well-formed."""
    try:
        root = ET.fromstring(xml)
    except (ET.ParseError, ValueError):
        return None
    name = "".join(element_text(e) for e in root.findall("name"))
    url = "".join(element_text(e) for e in root.findall("AustLII"))
    phrases = [element_text(e) for e in root.findall("catchphrases/catchphrase")]
    sentences = [(e.get("id"), element_text(e)) for e in root.findall("sentences/sentence")]
    return name, url, phrases, sentences


def case_id(file_name: str) -> str:
    return file_name.split(".", 1)[0]


def read_cases(folder: Path) -> list[tuple]:
    out = []
    for f in rows(folder, "case_files"):
        parsed = parse_case(f["xml"])
        if parsed is None:
            out.append((f["file_id"], f["file_name"], case_id(f["file_name"]), False, None, None, None, None))
        else:
            name, url, phrases, sentences = parsed
            out.append(
                (
                    f["file_id"],
                    f["file_name"],
                    case_id(f["file_name"]),
                    True,
                    strip(name),
                    strip(url),
                    strip("".join(p + " " for p in phrases)),
                    tuple(strip(s) for _, s in sentences),
                )
            )
    return out


def winners(folder: Path) -> dict[str, dict]:
    """Per case id, the winning well-formed file with its parsed parts and version count."""
    best: dict[str, dict] = {}
    versions: Counter = Counter()
    for f in rows(folder, "case_files"):
        parsed = parse_case(f["xml"])
        if parsed is None:
            continue
        cid = case_id(f["file_name"])
        versions[cid] += 1
        key = (f["modified_at"], f["file_name"], f["file_id"])
        if cid not in best or key > best[cid]["key"]:
            best[cid] = {"key": key, "file_id": f["file_id"], "file_name": f["file_name"], "parsed": parsed}
    for cid, w in best.items():
        w["versions"] = versions[cid]
    return best


def latest_case_files(folder: Path) -> list[tuple]:
    return [(cid, w["file_id"], w["file_name"], w["versions"]) for cid, w in winners(folder).items()]


def case_sentences(folder: Path) -> list[tuple]:
    out = []
    for cid, w in winners(folder).items():
        for pos, (sid, raw) in enumerate(w["parsed"][3]):
            out.append((cid, pos, sid, raw, strip(raw)))
    return out


def catchphrase_frequency(folder: Path) -> list[tuple]:
    counts: Counter = Counter()
    for w in winners(folder).values():
        for phrase in {strip(p) for p in w["parsed"][2]}:
            counts[phrase] += 1
    return list(counts.items())


def reply_tokens(folder: Path) -> list[dict]:
    out = []
    for a in rows(folder, "ner_annotations"):
        if a["reply"] is None:
            continue
        try:
            reply = json.loads(a["reply"])
        except json.JSONDecodeError:
            continue
        for sentence in reply.get("sentences") or []:
            for token in sentence.get("tokens") or []:
                out.append({"file_id": a["file_id"], "word": token.get("word"), "ner": token.get("ner")})
    return out


def entity_sets(folder: Path, label_map: dict[str, str] | None = None) -> dict[str, tuple]:
    by_file: dict[int, dict[str, set]] = defaultdict(lambda: {v: set() for v in ENTITY.values()})
    for t in reply_tokens(folder):
        label = (label_map or {}).get(t["ner"], t["ner"])
        if label in ENTITY and t["word"] is not None:
            by_file[t["file_id"]][ENTITY[label]].add(t["word"])
    out = {}
    for cid, w in winners(folder).items():
        sets = by_file.get(w["file_id"], {v: set() for v in ENTITY.values()})
        out[cid] = tuple(tuple(sorted(sets[c])) for c in ("person", "location", "organization"))
    return out


def _records(folder: Path, found: dict[str, tuple]) -> list[tuple]:
    out = []
    for cid, w in winners(folder).items():
        name, url, phrases, sentences = w["parsed"]
        empty = ((), (), ())
        out.append(
            (
                cid,
                strip(name),
                strip(url),
                strip("".join(p + " " for p in phrases)),
                tuple(strip(s) for _, s in sentences),
                *found.get(cid, empty),
            )
        )
    return out


def records_from_annotations(folder: Path) -> list[tuple]:
    return _records(folder, entity_sets(folder))


def gazetteer_tags(folder: Path) -> list[tuple]:
    phrases = set()
    for g in rows(folder, "gazetteer"):
        toks = tuple(RUN.findall(g["phrase"]))
        if toks:
            phrases.add((toks, g["ner"]))
    by_first = defaultdict(list)
    for toks, ner in phrases:
        by_first[toks[0]].append((toks, ner))
    out = []
    for cid, w in winners(folder).items():
        for pos, (_, raw) in enumerate(w["parsed"][3]):
            toks = RUN.findall(raw)
            best = {}
            for start, first in enumerate(toks):
                for ptoks, ner in by_first.get(first, []):
                    k = len(ptoks)
                    if tuple(toks[start : start + k]) == ptoks:
                        for i in range(start, start + k):
                            rank = (-k, start, ner)
                            if i not in best or rank < best[i]:
                                best[i] = rank
            for i, rank in best.items():
                out.append((cid, pos, i, toks[i], rank[2]))
    return out


def records_from_gazetteer(folder: Path) -> list[tuple]:
    sets: dict[str, dict[str, set]] = defaultdict(lambda: {v: set() for v in ENTITY.values()})
    for cid, _, _, word, ner in gazetteer_tags(folder):
        sets[cid][ENTITY[ner]].add(word)
    found = {
        cid: tuple(tuple(sorted(s[c])) for c in ("person", "location", "organization")) for cid, s in sets.items()
    }
    return _records(folder, found)


def terms(text: str) -> list[str]:
    return RUN.findall(text.lower())


def postings(records: list[tuple]) -> list[tuple]:
    out = []
    for rec in records:
        for field, value in zip(FIELDS, rec):
            text = " ".join(value) if isinstance(value, tuple) else value
            for term, tf in Counter(terms(text)).items():
                out.append((field, term, rec[0], tf))
    return out


def search(folder: Path, records: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """``(hits, hit_counts)`` for every search request."""
    index: dict[str, set] = defaultdict(set)
    for field, term, cid, _ in postings(records):
        index[term].add((cid, field))
    hits, counts = [], []
    for r in rows(folder, "search_requests"):
        wanted = set(terms(r["query"]))
        field = r["field"]
        valid = bool(wanted) and (field is None or field in FIELDS)
        found = set()
        if valid:
            for term in wanted:
                found |= {cid for cid, f in index.get(term, ()) if field is None or f == field}
        hits.extend((r["request_id"], cid) for cid in found)
        counts.append((r["request_id"], valid, len(found)))
    return hits, counts
