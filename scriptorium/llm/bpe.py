"""Byte-pair encoding and decoding with a given vocabulary.

Texts are split at white space, and the distinct words of a stretch of
documents are encoded together. An index maps each pair of neighbouring
symbols to all its positions. Active merge ranks are taken in ascending
order; each merge updates the lists of the pairs it touches. The vocabulary
is read from a tokenizer file in JSON form with word-end suffixes.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

NONE = np.iinfo(np.int32).max
SPACES = regex.compile(r"\s+")
# Control characters that Python's split() takes for white space and the vocabulary's pattern doesn't.
SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class PairIndexEncoder:
    """Encodes words through an index from symbol pairs to their positions."""

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        vocab = model["vocab"]
        end = model["end_of_word_suffix"]
        split = tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(split)
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        symbols = byte_symbols()
        self.inner = np.array([vocab[c] for c in symbols], np.int32)
        self.final = np.array([vocab[c + end] for c in symbols], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], np.int64)
        self.right = np.array([vocab[b] for _, b in merges], np.int64)
        self.made = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.width = len(self.tokens)
        keys = self.left * self.width + self.right
        self.by_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_key]
        # Ranks whose result takes part in an earlier merge: that merge then
        # comes before the rank's next position in the same word.
        earliest = np.full(self.width, NONE, np.int64)
        ranks = np.arange(len(merges))
        np.minimum.at(earliest, self.left, ranks)
        np.minimum.at(earliest, self.right, ranks)
        self.one_by_one = set(np.flatnonzero(earliest[self.made] < ranks).tolist())

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, or ``NONE``."""
        found = np.empty(len(left), np.int32)
        for part in (slice(at, at + 100_000) for at in range(0, len(left), 100_000)):
            wanted = left[part].astype(np.int64) * self.width + right[part]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found[part] = np.where(self.keys[at] == wanted, self.by_key[at], NONE)
        return found

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces one after another, and the number of ids of each."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        n, ends = len(raw), np.cumsum(sizes)
        if n == 0:
            return np.zeros(0, np.int32), sizes
        symbol = self.inner[raw]
        symbol[ends - 1] = self.final[raw[ends - 1]]
        after = np.arange(1, n + 1, dtype=np.int32)
        after[ends - 1] = -1
        before = np.arange(-1, n - 1, dtype=np.int32)
        before[np.r_[0, ends[:-1]]] = -1

        first = np.flatnonzero(after >= 0)
        rank = self.ranks(symbol[first], symbol[first + 1])
        first, rank = first[rank != NONE], rank[rank != NONE]
        order = np.argsort(rank, kind="stable")
        first, rank = first[order], rank[order]
        active, starts = np.unique(rank, return_index=True)
        index = dict(zip(active.tolist(), np.split(first, starts[1:]), strict=True)) if len(active) else {}
        added: dict[int, list[int]] = defaultdict(list)
        waiting = active.tolist()  # sorted, hence a heap
        while waiting:
            r = heapq.heappop(waiting)
            places = index.pop(r, None)
            if r in added:
                more = np.array(added.pop(r), np.int64)
                places = np.unique(more if places is None else np.concatenate([places, more]))
            elif places is None:
                continue
            a, b, made = self.left[r], self.right[r], self.made[r]
            follow = after[places]
            live = (symbol[places] == a) & (follow >= 0) & (symbol[follow] == b)
            places, follow = places[live], follow[live]
            if len(places) == 0:
                continue
            if a == b and len(places) > 1:  # in a run like "aaa", take every other pair from the left
                at = np.arange(len(places))
                chained = np.r_[False, follow[:-1] == places[1:]]
                taken = (at - np.maximum.accumulate(np.where(chained, 0, at))) % 2 == 0
                places, follow = places[taken], follow[taken]
            if r in self.one_by_one and len(places) > 1:
                word = np.searchsorted(ends, places, side="right")
                lead = np.r_[True, word[1:] != word[:-1]]
                if not lead.all():
                    added[r] = places[~lead].tolist()
                    heapq.heappush(waiting, r)
                    places, follow = places[lead], follow[lead]
            symbol[places] = made
            symbol[follow] = -1
            beyond = after[follow]
            after[places] = beyond
            before[beyond[beyond >= 0]] = places[beyond >= 0]
            previous = before[places]
            # Pairs that the merge creates, on its left and on its right.
            has_left, has_right = previous >= 0, beyond >= 0
            starts_at = np.concatenate([previous[has_left], places[has_right]])
            if len(starts_at):
                new = self.ranks(symbol[starts_at], symbol[after[starts_at]])
                found = new != NONE
                for p, q in zip(starts_at[found].tolist(), new[found].tolist(), strict=True):
                    if q not in added and q not in index:
                        heapq.heappush(waiting, q)
                    added[q].append(p)
        alive = symbol >= 0
        return symbol[alive], np.add.reduceat(alive, np.r_[0, ends[:-1]], dtype=np.int64)

    def words(self, text: str) -> list[str]:
        """The words of a text: special tokens stand alone, the rest splits at white space."""
        if "<|" in text:
            for token in self.special:
                text = text.replace(token, f" {token} ")
        return SPACES.split(text) if SEPARATORS.search(text) else text.split()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers. No word is a special token."""
        # Lower case goes letter by letter, without the special form of a final sigma.
        plain = unicodedata.normalize("NFC", "\n".join(words)).replace("Σ", "σ").lower().split("\n") if words else []
        split = [(w,) if w.isalpha() else self.pieces.findall(w) for w in plain]
        pieces = list({p for found in split for p in found})
        ids, sizes = self.encode_pieces([p.encode() for p in pieces])
        raw, ends = ids.astype("<u4").tobytes(), (np.cumsum(sizes) * 4).tolist()
        coded = {p: raw[a:b] for p, a, b in zip(pieces, [0, *ends], ends, strict=False)}
        return [coded[found[0]] if len(found) == 1 else b"".join([coded[p] for p in found]) for found in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: their tokens joined by spaces, as the vocabulary names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def load_encoder(path: str) -> PairIndexEncoder:
    with open(path, encoding="utf-8") as file:
        return PairIndexEncoder(json.load(file))


def encode_texts(encoder: PairIndexEncoder, texts: list[str | None], known: dict[str, bytes]) -> Iterator[bytes]:
    """Ids of each text. ``known`` holds the words met so far and is filled."""
    known.update((token, i.to_bytes(4, "little")) for token, i in encoder.special.items())
    new = set()
    for text in texts:
        if text:
            new.update(encoder.words(text))
    fresh = list(new - known.keys())
    known.update(zip(fresh, encoder.encode_words(fresh), strict=True))
    for text in texts:
        yield b"".join(map(known.__getitem__, encoder.words(text))) if text else b""


def stretches(texts: list[str | None], size: int) -> Iterator[slice]:
    """Slices of consecutive texts holding about ``size`` characters each."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= size:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def encode(docs: DataFrame, tokenizer_path: str, decoded: bool = False, stretch: int = 2_000_000, max_words: int = 50_000) -> DataFrame:
    """``doc_id, ids`` of every document; ``ids`` are little-endian unsigned 32-bit integers.

    With ``decoded``, the text that the ids stand for follows, made in the same
    task. Whole texts are encoded; a null or empty text has no ids. Other
    columns are ignored, repeated rows are encoded each, a null ``doc_id``
    stays null. ``stretch`` bounds the characters whose distinct words are
    encoded together, ``max_words`` the words remembered between stretches.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(load_encoder(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in stretches(texts, stretch):
                ids = list(encode_texts(encoder.value, texts[part], known))
                if len(known) > max_words:
                    known.clear()
                columns = {"doc_id": batch.column("doc_id").slice(part.start, part.stop - part.start), "ids": pa.array(ids, pa.binary())}
                if decoded:
                    columns["decoded"] = pa.array((encoder.value.decode(np.frombuffer(x, "<u4")) for x in ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", decoded string" * decoded)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids, decoded`` for a table with ``doc_id`` and ``ids``; null ids give an empty text."""
    encoder = encoded.sparkSession.sparkContext.broadcast(load_encoder(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            ids = batch.column("ids")
            texts = [encoder.value.decode(np.frombuffer(x or b"", "<u4")) for x in ids.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"]
            )

    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string"
    return encoded.select("doc_id", "ids").mapInArrow(run, schema)
