"""Groups of near-duplicate documents by a chosen-path similarity join.

Texts are compared as sets of word shingles. Documents with equal sets form
one class, and only classes are joined. Each tree branches the classes by a
minwise token of their sets: similar sets mostly agree on it, so they follow
the same path. A node with few members is compared exhaustively. A larger one
branches again by further tokens, until it is small or holds close copies only.
Independent trees repeat this, so that the chance of missing a pair falls with
each tree. Sketches propose groups; full shingle sets confirm every link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.tables import whole_runs, written

SKETCH = 128  # minwise tokens per set, of two bytes each
TREES = 8  # their roots take one token each, of four bytes
PATHS = 2  # independent ways on from a root with many members
SPANS = (1, 7)  # further tokens that such a way takes: most end after the first
NODE = 64  # members that are compared exhaustively
CLOSE = 0.85  # share of a node's members that go on together if they are close copies
BLOCK = 256  # members of a large node that meet as many unconnected ones at a time
# A pair at the threshold falls four standard errors short of its similarity less than once in 10,000.
MARGIN = 4 * np.sqrt(0.16 / SKETCH)

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 2**31, SKETCH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are split at ASCII white space, with A-Z in lower case. A text with
    fewer words than ``width`` is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    mixed = hashes[:n].copy()
    for i in range(1, width):
        mixed *= _MIX[0]
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[i : i + n]
    mixed *= _MIX[1]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The low half of the set's smallest value under each of ``SKETCH`` hash functions, then the high halves for the roots."""
    low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(SKETCH, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(hashes), 1024):
        values = low[at : at + 1024] * _FACTORS[:, None] + high[at : at + 1024]
        np.minimum(least, values.min(axis=1), out=least)
    return np.concatenate([least, least[:TREES] >> np.uint32(16)]).astype(np.uint16)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketched = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found = shingles(text, width)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                sketched.append(sketch(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketched, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "sketch"],
            )

    return run


def _labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each of ``n`` rows over the edges ``a``-``b``."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_sketches(least: float) -> Callable:
    """Links rows of a node whose sketches agree on a share ``least`` of their tokens."""

    def link(nodes: np.ndarray, data: list[bytes]) -> np.ndarray:
        tokens = np.frombuffer(b"".join(data), np.uint16).reshape(-1, SKETCH + TREES)[:, :SKETCH]
        found_a, found_b = [], []
        rows, step = np.arange(len(nodes)), 0
        while len(rows):  # every row against the one ``step`` places on, for all nodes at once
            step += 1
            rows = rows[rows + step < len(nodes)]
            rows = rows[nodes[rows] == nodes[rows + step]]
            alike = np.concatenate(
                [(tokens[r] == tokens[r + step]).mean(axis=1) >= least for r in np.array_split(rows, len(rows) // 20_000 + 1)]
            )
            found_a.append(rows[alike])
            found_b.append(rows[alike] + step)
        return _labels(len(nodes), np.concatenate(found_a or [rows]), np.concatenate(found_b or [rows]))

    return link


def similarity(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted distinct arrays."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return shared, len(both) - shared


def link_texts(width: int, percent: int) -> Callable:
    """Links rows of a node whose texts' full sets share ``percent`` hundredths of their union.

    Sketches rule out most pairs before their sets are compared.
    """

    def link(nodes: np.ndarray, data: list[bytes]) -> np.ndarray:
        label = np.arange(len(nodes))
        starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], len(nodes)], strict=True):
            sets = [shingles(text, width) for text in data[start:end]]
            tokens = np.stack([sketch(found)[:SKETCH] for found in sets])
            sizes = np.array([len(found) for found in sets])
            part = label[start:end]
            for i in range(1, len(sets)):
                fitting = 100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])
                alike = (tokens[:i] == tokens[i]).mean(axis=1) >= percent / 100 - MARGIN
                for j in np.flatnonzero(fitting & alike & (part[:i] != part[i])):
                    if part[i] != part[j]:
                        shared, union = similarity(sets[i], sets[j])
                        if shared and 100 * shared >= percent * union:
                            old, new = max(part[i], part[j]), min(part[i], part[j])
                            part[part == old] = new
        return label

    return link


def likely(rows: DataFrame, key: str, ids: DataFrame, bits: int = 2**26) -> DataFrame:
    """All ``rows`` whose ``key`` is among ``ids``, and few others, without a shuffle.

    The ids set bits of a bitmap whose size is fixed, so its broadcast is
    bounded (8 MB for 2**26 bits). The more ids there are, the more other
    rows pass; a join afterwards removes them.
    """
    spot = F.pmod(F.xxhash64(F.col(key)), F.lit(bits))
    marked = ids.select(F.pmod(F.xxhash64(F.col(ids.columns[0])), F.lit(bits)).alias("spot"))
    maps = marked.groupBy(F.bitmap_bucket_number("spot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("marks")
    )
    at = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked_here = F.expr("shiftright(byte, cast(at % 8 as int)) & 1") == 1
    met = rows.withColumn("bucket", F.bitmap_bucket_number(spot)).join(F.broadcast(maps), "bucket")
    return met.withColumns({"at": at, "byte": byte}).where(marked_here).select(*rows.columns)


def _linked(places: DataFrame, data: DataFrame, link: Callable) -> DataFrame:
    """``node, id, linked`` with the first linked row of each row's cell; anchors come first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in whole_runs(batches, "cell"):
            ids = piece.column("id").to_numpy()
            first = link(piece.column("cell").to_numpy(), piece.column("data").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [piece.column("node").combine_chunks(), pa.array(ids), pa.array(ids[first])], names=["node", "id", "linked"]
            )

    # The same order everywhere makes nodes that share members link them to the same one.
    ordered = places.join(data, "id").repartition("cell").sortWithinPartitions("cell", "place", F.xxhash64("id"), "id")
    return ordered.select("cell", "node", "id", "data").mapInArrow(run, "node long, id long, linked long")


def _share(parts: str) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(parts)), F.col(parts))


def _every(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))


def _links(linked: DataFrame) -> DataFrame:
    return linked.where("id != linked").select(F.col("id").alias("a"), F.col("linked").alias("b"))


def connected(members: DataFrame, data: DataFrame, link: Callable) -> DataFrame:
    """``id, component`` for ids connected by links between similar members of a node, whatever its size.

    ``members`` has ``node`` and ``id``; ``data`` has ``id`` and the ``data``
    to compare. A node of up to ``NODE`` members is one cell. A larger one is
    dealt over several cells that share one member, the anchor. Members that
    their cell doesn't connect to the anchor are then compared with the whole
    node, in blocks, so that no link is lost.
    """
    least = F.min(F.struct(F.xxhash64("id").alias("h"), "id"))
    large = members.groupBy("node").agg(F.count("*").alias("n"), least.alias("least")).where(F.col("n") > NODE)
    large = written(large.select("node", "n", F.col("least.id").alias("anchor")), "near-dup-large-nodes")
    placed = members.join(large, "node", "left").withColumn("cells", F.ceil(F.coalesce("n", F.lit(1)) / NODE))
    is_anchor = F.coalesce(F.col("id") == F.col("anchor"), F.lit(False))
    cells = F.when(is_anchor, F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).otherwise(F.array(_share("cells")))
    dealt = placed.select("node", "id", F.explode(cells).alias("k"), F.when(is_anchor, 0).otherwise(1).alias("place"))
    first = written(_linked(dealt.select(F.xxhash64("node", "k").alias("cell"), "node", "place", "id"), data, link), "near-dup-links")

    astray = first.join(large, "node").where("linked != anchor").select("node", "id", F.ceil(F.col("n") / BLOCK).alias("parts"))
    astray = written(astray, "near-dup-astray")
    if astray.isEmpty():
        return components(_links(first))
    blocks = astray.groupBy("node", "parts").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    asked = astray.join(blocks.drop("parts"), "node").select("node", "id", _every("parts").alias("k"), _share("blocks").alias("m"), F.lit(0).alias("place"))
    answering = members.join(blocks, "node").select("node", "id", _share("parts").alias("k"), _every("blocks").alias("m"), F.lit(1).alias("place"))
    again = asked.unionByName(answering).select(F.xxhash64("node", "k", "m").alias("cell"), "node", "place", "id")
    return components(_links(first).unionByName(_links(_linked(again, data, link))))


def components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable over the links ``a, b``, for every linked id.

    Each round ties all larger neighbours of an id to its smallest one, then
    all smaller ones, which shortens every path until only stars are left.
    """

    def least(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("m"))

    def pairs(*ends: tuple[str, str]) -> Column:
        return F.explode(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ends])).alias("e")

    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    while not _stars(edges):
        both = edges.select(pairs(("a", "b"), ("b", "a"))).select("e.*")
        up = both.join(least(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        down = up.join(least(up), "a").select(pairs(("b", "m"), ("a", "m"))).select("e.*").where("a != b")
        edges = written(down.distinct(), "components")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _stars(edges: DataFrame) -> bool:
    """Whether each id has one link, to an id that has none: then the latter is its component."""
    ends = edges.select(F.explode(F.array(F.struct("a", F.lit(1).alias("links")), F.struct(F.col("b").alias("a"), F.lit(0).alias("links")))).alias("e"))
    found = ends.groupBy("e.a").agg(F.sum("e.links").alias("links"), F.min("e.links").alias("least"))
    return found.where("links > 1 or links > least").isEmpty()


def _next_node(node: Column) -> Column:
    """The node that a set reaches from ``node``, by the minwise token which that node looks at."""
    place = (TREES + F.pmod(node, F.lit(SKETCH - TREES))).cast("int")
    return F.xxhash64(node, F.substring("data", place * 2 + 1, F.lit(2)))


def _followed(members: DataFrame, sketches: DataFrame, span: int) -> DataFrame:
    """``id, node, n, ended``: where the ways from large nodes end within ``span`` tokens, or how far they come.

    ``members`` has ``id``, ``node`` and its size ``n``. A set's way depends on
    its sketch alone, so all nodes of the span are found and counted at once.
    """
    way = F.aggregate(
        F.sequence(F.lit(1), F.lit(span)), F.array("node"), lambda found, _: F.concat(found, F.array(_next_node(F.element_at(found, -1))))
    )
    nodes = F.transform(F.slice(way, 2, span), lambda node, at: F.struct(at.alias("at"), node.alias("node"), F.get(way, at).alias("before")))
    steps = members.join(sketches, "id").select("id", F.col("node").alias("start"), F.col("n").alias("first"), F.inline(nodes))
    steps = written(steps, "near-dup-steps")

    # Where a way ends depends on the nodes alone, of which there are far fewer than steps.
    sizes = steps.groupBy("node").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("at", "before", "first")])
    sizes = written(sizes.where("n > 1"), "near-dup-sizes")
    large = sizes.where(F.col("n") > NODE).select(F.col("node").alias("before"), F.col("n").alias("n_before"))
    before = F.when(F.col("at") == 0, F.col("first")).otherwise(F.col("n_before"))
    entered = sizes.join(large, "before", "left").withColumn("n_before", before).where("n_before is not null")
    ended = (F.col("n") <= NODE) | (F.col("n") >= CLOSE * F.col("n_before"))
    ends = entered.select("node", "n", ended.alias("ended")).where(F.col("ended") | (F.col("at") == span - 1))

    met = steps.select("id", "start", "at", "node").join(ends, "node")
    found = met.groupBy("id", "start").agg(F.min(F.struct("at", "node", "n", "ended")).alias("end"))
    return found.select("id", "end.node", "end.n", "end.ended")


def candidate_nodes(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node, id`` of all nodes with two or more members at which branching ends, and the sketches of their members.

    ``classes`` has ``id`` and the sketch as ``data``. A way ends where few
    members are left, or where nearly all go on together: these are close
    copies, which further tokens won't part.
    """
    roots = [F.xxhash64(F.lit(t), F.substring("data", 2 * t + 1, 2), F.substring("data", 2 * (SKETCH + t) + 1, 2)) for t in range(TREES)]
    level = classes.select("id", F.explode(F.array(*roots)).alias("node"))
    sizes = level.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    met = written(level.join(sizes, "node").select("id", "node", "n", (F.col("n") <= NODE).alias("ended")), "near-dup-nodes")
    # Most classes are alone at every root and aren't looked at again.
    classes = written(likely(classes, "id", met.select("id")), "near-dup-met")

    starts = F.explode(F.array(*[F.xxhash64("node", F.lit(path)) for path in range(PATHS)]))
    ended, growing = met.where("ended"), met.where("not ended").select("id", "n", starts.alias("node"))
    for span in SPANS:
        followed = written(_followed(growing, classes, span), "near-dup-nodes")
        ended, growing = ended.unionByName(followed.where("ended")), followed.where("not ended")
    return ended.unionByName(growing).select("node", "id"), classes


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` hundredths of their union. ``component_id`` is the
    smallest ``doc_id`` reachable over links; ``kept`` marks that document.

    Whole texts are read. A null text or one without words has an empty set
    and is linked with nothing. A null ``doc_id`` gets a null component and is
    kept. Repeated rows get a result each; rows that share a ``doc_id`` count
    as linked. Other columns are ignored, and an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = written(
        texts.mapInArrow(_sketches(width), "doc_id long, n_shingles long, set_key binary, sketch binary"), "near-dup-sketches"
    )
    full = sets.where("n_shingles > 0 and doc_id is not null")
    classes = written(full.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")), "near-dup-classes")

    nodes, sketches = candidate_nodes(classes.select("id", F.col("sketch").alias("data")))
    groups = connected(nodes, sketches, link_sketches(percent / 100 - MARGIN))
    groups = groups.select("id", F.col("component").alias("node"))
    grouped = written(groups.unionByName(groups.select(F.col("node").alias("id"), "node").distinct()), "near-dup-groups")
    compared = likely(texts, "doc_id", grouped.select("id")).select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("data"))
    linked = connected(grouped, compared, link_texts(width, percent))

    named = classes.join(linked, "id", "left").select(F.col("set_key").alias("key"), F.coalesce("component", "id").alias("found"))
    result = sets.select("doc_id", "n_shingles", "set_key").join(named, F.col("set_key") == F.col("key"), "left")
    component = F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
