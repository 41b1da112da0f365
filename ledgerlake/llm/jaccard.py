"""Exact Jaccard self-join of documents on word shingles, with partition signatures.

Two sets that are alike enough differ in few elements. If the feature domain is cut into more than half as many groups
of parts, they differ in one element at most within some group, and so agree on all its parts but one. Each set is
described by one signature for every such choice of parts, and sets of about equal size that are alike enough share a
signature. How many groups there are follows from the size band.

Equal sets are one node from the start. The nodes that share a signature are first compared with one leader among
them, which joins groups of copies by few comparisons; then the pairs that lie in different components still are
compared. Signatures choose their leaders in several orders: near copies share many signatures, so each of them meets
several leaders, and few are left for the second step. Similar sets share more signatures than one, so that step leaves
out each set's most frequent ones, as many as it can spare; a passage that many texts share then pairs few of them.
Signatures that the very same nodes share count as one from then on, so two sets meet once and not for each of them.
Differences of parity sketches never exceed those of the sets and rule out most chance pairs before the sets
themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm import arrowtext as at
from ledgerlake.llm.components import connected_components
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.session import small_batches, work_dir
from ledgerlake.sources.sinks import materialize

SHINGLE_WORDS = 5
# Linked from 80 % on: the sets then differ in at most a ninth of the sum of their sizes.
SIMILAR_PERCENT = 80

# The domain is cut into groups of parts. A signature covers all parts of a group but one, so a group may differ in one
# element and still give a common signature. Similar sets differ in at most two ninths of the size of the larger one:
# with fewer than nine elements for each group of the largest sets in a band, some group differs in one at most.
GROUP_PARTS = 3
GROUP_ELEMENTS = 8
EXTRA_GROUPS = 3
# Smaller sets are similar only if they are equal.
SMALLEST = 4

# Orders in which signatures choose the leader of their nodes.
LEADER_ORDERS = 16

# Sets of a group of candidates that one task holds at a time are at most about twice as many.
BLOCK_NODES = 1000

# Columns of a set's 1024-bit parity sketch, and of its fold to 256 bits, which is enough for short texts.
_SKETCH = tuple(f"q{i}" for i in range(16))
_PARITY = ("p0", "p1", "p2", "p3")


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of the texts one after another, and the bounds of each text's.

    Words are runs between ASCII white space, A-Z in lower case. A text with fewer words than ``width`` has them all
    as its one shingle; one without words has none.
    """
    raw, bounds = at.text_bytes(texts)
    data = at.lower_ascii(raw)
    starts, ends, of_text = at.words(data, bounds, at.SPACED_WORDS)
    hashes = at.word_hashes(data, starts, ends)
    counts = np.diff(of_text)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(out_bounds[-1], dtype=np.uint64)
    long_ = np.repeat(counts >= width, sizes)
    out[long_] = at.window_hashes(hashes, width)[at.windows_within(of_text, width)]
    for n in range(1, width):
        rows = np.flatnonzero(counts == n)
        out[out_bounds[rows]] = at.window_hashes(hashes, n)[of_text[rows]] + np.uint64(n) if len(rows) else 0
    for a, b in zip(out_bounds[:-1].tolist(), out_bounds[1:].tolist()):
        out[a:b].sort()
    first = np.ones(len(out), dtype=bool)
    first[1:] = out[1:] != out[:-1]
    first[out_bounds[:-1][sizes > 0]] = True
    return out[first], np.concatenate([[0], np.cumsum(first)])[out_bounds]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the ranges between the bounds, modulo 2**64."""
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _shorten(hashes: np.ndarray) -> np.ndarray:
    """The lower six bytes of each hash, as rows: enough to tell hashes apart that are compared with few others."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])


def _lengthen(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), dtype=np.uint8)
    out[:, :6] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _nodes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """An identity for each set, the same for equal sets."""
    return at.mix(_sums(at.mix(hashes), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def describe(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``spare`` signatures, the ``node`` that equal sets share, and each set's parity sketch."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.pieces(batches, "text"):
            hashes, bounds = shingle_sets(batch.column("text"), width)
            sizes = np.diff(bounds)
            bit = np.repeat(np.arange(batch.num_rows), sizes) * 1024 + (hashes & np.uint64(1023)).astype(np.int64)
            odd = np.bincount(bit, minlength=batch.num_rows * 1024).astype(np.uint8) & 1
            sketch = np.packbits(odd.reshape(-1, 1024), axis=1).view(np.int64)
            columns = [batch.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(spare_signatures(hashes, bounds))]
            columns += [pa.array(_nodes(hashes, bounds))]
            columns += [pa.array(np.ascontiguousarray(sketch[:, i])) for i in range(16)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "spare", "node", *_SKETCH])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(each, "doc_id bigint, n_shingles bigint, spare bigint, node bigint, " + ", ".join(f"{q} bigint" for q in _SKETCH))


def _bands(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each band: its sets, their band, where the parts of each begin, and content and filling of all parts by group.

    A band holds the sizes from over half a power of two up to it. Sets that may have a similar one in the next band
    are also described for that band.
    """
    sizes = np.diff(bounds)
    band = np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    for up in (0, 1):
        chosen = np.flatnonzero((sizes >= SMALLEST) & ((up == 0) | (sizes * 100 > SIMILAR_PERCENT << band)))
        if len(chosen) == 0:
            continue
        parts = GROUP_PARTS * ((1 << (band[chosen] + up)) // GROUP_ELEMENTS + EXTRA_GROUPS)
        begins = np.concatenate([[0], np.cumsum(parts)])
        of_set = np.repeat(np.arange(len(chosen)), sizes[chosen])
        inside = np.arange(len(of_set)) - np.repeat(np.cumsum(sizes[chosen]) - sizes[chosen], sizes[chosen])
        elements = hashes[bounds[chosen][of_set] + inside]
        part = begins[of_set] + (((elements >> np.uint64(32)) * parts[of_set].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        heads = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        content, filled = np.zeros(begins[-1], dtype=np.uint64), np.zeros(begins[-1], dtype=bool)
        content[part[heads]] = np.add.reduceat(at.mix(elements ^ np.uint64(0x5BD1E995)), heads)
        filled[part[heads]] = True
        yield chosen, band[chosen] + up, begins, content.reshape(-1, GROUP_PARTS), filled.reshape(-1, GROUP_PARTS)


def _surely_shared(sizes: np.ndarray, band: np.ndarray, begins: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """How many signatures each set has at least in common with any similar set of the band.

    Sets of n and m elements that are similar differ in at most a ninth of n + m. A differing element spoils all
    signatures of its group but that without its part; a second one in another part of the group spoils that as well.
    """
    largest = np.minimum(sizes * 100 // SIMILAR_PERCENT, 1 << band)
    differ = (sizes + largest) * (100 - SIMILAR_PERCENT) // (100 + SIMILAR_PERCENT)
    parts = filled.sum(axis=1)
    several, one = (np.add.reduceat(x.astype(np.int64), begins[:-1] // GROUP_PARTS) for x in (parts > 1, parts == 1))
    first = np.minimum(differ, several + one)
    return GROUP_PARTS * several + (GROUP_PARTS - 1) * (one - first) - np.minimum(differ - first, several)


def spare_signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many signatures each set can do without and still share one with every similar set.

    If both sets leave out their most frequent ones, one fewer than they surely share, the rarest that they share stays
    in both.
    """
    sizes = np.diff(bounds)
    spare = np.full(len(sizes), np.iinfo(np.int64).max)
    for sets, band, begins, _, filled in _bands(hashes, bounds):
        spare[sets] = np.minimum(spare[sets], _surely_shared(sizes[sets], band, begins, filled) - 1)
    return np.where(sizes >= SMALLEST, np.maximum(spare, 0), 0)


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the sets, one for each choice of all parts of a group but one, and the set that each belongs to.

    Choices without elements are left out, since most sets would share them. Only the few sets that are not sure to
    share another one have those too: there are more groups than two sets can differ in twice, so two such sets agree on
    some choice, be it an empty one.
    """
    sizes = np.diff(bounds)
    found, owners = [], []
    for sets, band, begins, content, filled in _bands(hashes, bounds):
        parts = np.diff(begins)
        of_set = np.repeat(np.arange(len(sets)), parts)
        left = (content.sum(axis=1, keepdims=True) - content).ravel()
        some = (filled.sum(axis=1, keepdims=True) - filled).ravel() > 0
        keep = np.flatnonzero(some | (_surely_shared(sizes[sets], band, begins, filled) < 1)[of_set])
        of_set = of_set[keep]
        choice = (keep - begins[of_set]) * 64 + band[of_set]
        found.append(at.mix(left[keep] + at.mix(choice.astype(np.uint64))))
        owners.append(sets[of_set])
    if not found:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    return np.concatenate(found), np.concatenate(owners)


def shared_signatures(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Nodes that share a signature: ``shared``, which names the set of these nodes, ``node`` and ``leader``, one of them.

    Signatures are cut to 48 bits within their hash range; a chance match is ruled out later, when sets are compared.

    Signatures travel packed by hash range, since most of them occur once and need no row of their own. A task sends
    equal sets once.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(6, int(np.ceil(np.log2(tasks * 8))))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in at.pieces(batches, "text"):
            hashes, bounds = shingle_sets(batch.column("text"), width)
            nodes = _nodes(hashes, bounds)
            fresh = np.zeros(len(nodes), dtype=bool)
            for i, node in enumerate(nodes.tolist()):
                if node not in sent:
                    sent.add(node)
                    fresh[i] = True
            found, owner = signatures(hashes, bounds)
            found, owner = found[fresh[owner]], owner[fresh[owner]]
            bucket = (found >> np.uint64(64 - bits)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            found, owner, bucket = found[order], nodes[owner[order]], bucket[order]
            cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else np.zeros(1, int)
            ranges = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
            columns = [pa.array(bucket[cuts[:-1]] if ranges else np.zeros(0, np.int32))]
            short = _shorten(found)
            columns += [pa.array([x[a:b].tobytes() for a, b in ranges], pa.binary()) for x in (short, owner)]
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", "signatures", "nodes"])

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[bytes, bytes]] = []
        current = None
        for batch in batches:
            for bucket, found, nodes in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current and held:
                    yield _groups(held)
                    held = []
                current = bucket
                held.append((found, nodes))
        if held:
            yield _groups(held)

    rows = docs.select("text").mapInArrow(send, "bucket int, signatures binary, nodes binary")
    return rows.repartition(tasks, "bucket").sortWithinPartitions("bucket").mapInArrow(
        group, "shared bigint, node bigint, leader bigint"
    )


def _groups(held: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    """The groups of two or more different nodes under one signature."""
    found = _lengthen(b"".join(x for x, _ in held)).view(np.int64)
    nodes = np.frombuffer(b"".join(x for _, x in held), dtype=np.int64)
    order = np.argsort(found)
    found, nodes = found[order], nodes[order]
    same = found[1:] == found[:-1]
    repeated = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    found, nodes = found[repeated], nodes[repeated]
    rank = at.mix(nodes.view(np.uint64) ^ at.mix(found.view(np.uint64) % np.uint64(LEADER_ORDERS) + np.uint64(1)))
    order = np.lexsort((nodes, rank, found))
    found, nodes = found[order], nodes[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (nodes[1:] != nodes[:-1])
    found, nodes = found[new], nodes[new]
    heads = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, int)
    sizes = np.diff(np.append(heads, len(found)))
    keep, leader = np.repeat(sizes > 1, sizes), np.repeat(nodes[heads], sizes)
    # Should two sets of nodes get the same name, they count as one larger set, and no pair is lost.
    shared = np.repeat(_nodes(nodes.view(np.uint64), np.append(heads, len(found))), sizes)
    return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (shared, nodes, leader)], names=["shared", "node", "leader"])


def _may_link(a: str, b: str, sketch: tuple[str, ...] = _PARITY) -> Column:
    """Whether sizes and sketches leave room for the similarity: the sets differ at least where the sketches do."""
    total = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    apart = F.abs(F.col(f"{a}.n_shingles") - F.col(f"{b}.n_shingles"))
    differ = sum((F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in sketch), F.lit(0))
    return F.greatest(apart, differ) * (100 + SIMILAR_PERCENT) <= total * (100 - SIMILAR_PERCENT)


def _folded(sketch: tuple[str, ...]) -> list[Column]:
    """The sketch of a quarter of the width: its bits are the parities of those that fall together."""
    words = [F.col(sketch[i]) for i in range(16)]
    return [words[i].bitwiseXOR(words[i + 4]).bitwiseXOR(words[i + 8]).bitwiseXOR(words[i + 12]).alias(p) for i, p in enumerate(_PARITY)]


def _digest(hashes: np.ndarray) -> bytes:
    """Parity sketch of a set with about a bit for each element, for sets too large for the fixed one."""
    bits = 1 << max(10, int(len(hashes) - 1).bit_length())
    return np.packbits(np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def _sketches_fit(left: tuple[int, np.ndarray], right: tuple[int, np.ndarray]) -> bool:
    """Whether two sets, given as sizes and sketches, may be similar; the longer sketch is folded to the shorter."""
    (n, x), (m, y) = left, right
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(z.reshape(-1, size), axis=0) for z in (x, y))
    return int(np.bitwise_count(x ^ y).sum()) * (100 + SIMILAR_PERCENT) <= (n + m) * (100 - SIMILAR_PERCENT)


def _sets_fit(left: tuple[int, np.ndarray], right: tuple[int, np.ndarray]) -> bool:
    """Whether two sets are similar enough."""
    both = np.sort(np.concatenate([left[1], right[1]]))
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= SIMILAR_PERCENT * (len(both) - common)


def verified_links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """The ``pairs`` of nodes (``a``, ``b``) whose sets are similar enough.

    Sketches, first of a fixed size and then of the sets' own, leave few pairs whose sets have to meet.
    """
    facts = nodes.drop("doc_id")
    wide = pairs.alias("p").join(facts.alias("x"), F.col("p.a") == F.col("x.node")).join(facts.alias("y"), F.col("p.b") == F.col("y.node"))
    near = _fitting(wide.where(_may_link("x", "y", _SKETCH)).select("p.a", "p.b"), nodes, docs, width, exact=False)
    return _fitting(near, nodes, docs, width, exact=True)


def _fitting(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, exact: bool) -> DataFrame:
    """The pairs whose sets fit, or whose sketches do where not ``exact``.

    A node's home is the smallest node that it is paired with, so copies of one text mostly share a home. Their pairs
    are compared there, and a set travels once and not with each of its pairs. A large home is cut into blocks, and two
    blocks with pairs between them are a place of their own. One document stands for each node, and only the texts of
    those are cut into shingles again.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.pieces(batches, "text"):
            hashes, bounds = shingle_sets(batch.column("text"), width)
            nodes_, rows = _nodes(hashes, bounds).tolist(), ([], [], [], [])
            for i, places in enumerate(batch.column("places").to_pylist()):
                mine = hashes[bounds[i] : bounds[i + 1]]
                packed = _shorten(mine).tobytes() if exact else _digest(mine)
                for place in places:
                    rows[0].append(place), rows[1].append(nodes_[i]), rows[2].append(len(mine)), rows[3].append(packed)
            columns = [pa.array(x, pa.int64()) for x in rows[:2]] + [pa.nulls(len(rows[0]), pa.int64())]
            columns += [pa.array(rows[2], pa.int64()), pa.array(rows[3], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "a", "b", "size", "elements"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held = None, {}
        for batch in batches:
            links = []
            for place, a, b, size, elements in zip(*(c.to_pylist() for c in batch.columns)):
                if place != here:
                    here, held = place, {}
                if b is None:
                    held[a] = size, _lengthen(elements) if exact else np.frombuffer(elements, dtype=np.uint8)
                elif fits(held[a], held[b]):
                    links.append((a, b))
            columns = [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    spark, fits = docs.sparkSession, _sets_fit if exact else _sketches_fit
    pairs = materialize(pairs, work_dir(spark, "pairs"))
    both = pairs.select(F.col("a").alias("node"), F.col("b").alias("other")).union(pairs.select("b", "a"))
    homes = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("home"))
    blocks = homes.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / BLOCK_NODES).alias("blocks"))
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), "blocks")).alias("block")
    homes = materialize(homes.join(blocks, "home").select("node", block), work_dir(spark, "homes"))
    placed = pairs.join(homes.withColumnRenamed("node", "a"), "a")
    placed = placed.join(homes.select(F.col("node").alias("b"), F.col("block").alias("other")), "b")
    place = F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias("place")
    placed = materialize(placed.select(place, "a", "b"), work_dir(spark, "pairs"))

    wanted = placed.select("place", F.col("a").alias("node")).union(placed.select("place", "b"))
    wanted = wanted.groupBy("node").agg(F.collect_set("place").alias("places")).join(nodes, "node").select("doc_id", "places")
    texts = docs.join(broadcast_if_small(materialize(wanted, work_dir(spark, "chosen"))), "doc_id").select("text", "places")
    rows = texts.mapInArrow(sets, "place bigint, a bigint, b bigint, size bigint, elements binary")
    rows = rows.unionByName(placed, allowMissingColumns=True)
    rows = rows.repartition("place").sortWithinPartitions("place", F.col("b").asc_nulls_first())
    return materialize(rows.mapInArrow(compare, "a bigint, b bigint"), work_dir(spark, "links"))


def similar_documents(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest ``doc_id`` it is linked to over any number of links.

    Documents link when the Jaccard similarity of their shingle sets is at least 0.8. ``docs`` needs a unique
    ``doc_id`` and ``text``. A null text or one without words has no shingles and links with nothing.
    """
    with small_batches(docs.sparkSession):
        return _linked(docs, width)


def _linked(docs: DataFrame, width: int) -> DataFrame:
    spark = docs.sparkSession
    members = materialize(describe(docs, width), work_dir(spark, "shingles"))
    filled = members.where("n_shingles > 0")
    nodes = filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "spare", *_SKETCH)])
    nodes = materialize(nodes, work_dir(spark, "nodes"))
    groups = materialize(shared_signatures(docs, width), work_dir(spark, "signatures"))

    facts = nodes.select("node", "n_shingles", *_folded(_SKETCH))
    spokes = groups.where("node <> leader").select("leader", "node").distinct().alias("s")
    spokes = spokes.join(facts.alias("x"), F.col("s.leader") == F.col("x.node")).join(facts.alias("y"), F.col("s.node") == F.col("y.node"))
    spokes = spokes.where(_may_link("x", "y")).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    links = verified_links(spokes, nodes, docs, width)
    found = connected_components(links)

    part = F.coalesce("component", "node").alias("part")
    members_of = groups.groupBy("shared", "node").agg(F.count(F.lit(1)).alias("times"))
    placed = members_of.join(found, "node", "left").select("shared", "node", "times", part)
    open_ = placed.groupBy("shared").agg(F.min("part").alias("lo"), F.max("part").alias("hi"), F.count(F.lit(1)).alias("nodes"))
    placed = placed.join(open_.where("lo < hi").select("shared", "nodes"), "shared")
    # The whole sketch tells sets apart that are almost alike enough, which share many signatures.
    placed = placed.join(nodes.select("node", "n_shingles", "spare", *_SKETCH), "node")
    frequent_first = Window.partitionBy("node").orderBy(F.desc("nodes"), "shared").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("place", F.sum("times").over(frequent_first)).where("place > spare").drop("place", "nodes", "times", "spare")
    apart = (F.col("x.shared") == F.col("y.shared")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.part") != F.col("y.part"))
    rest = placed.alias("x").join(placed.alias("y"), apart & _may_link("x", "y", _SKETCH))
    rest = rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    more = verified_links(rest, nodes, docs, width)
    if not more.isEmpty():
        # One link to its component's smallest node stands for all earlier links of a node.
        found = connected_components(more.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    named = nodes.join(found, "node", "left").select("node", "doc_id", part)
    smallest = named.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "part").select("node", "component_id")
    rows = members.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    return rows.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each ``doc_id``, that with the smallest text; only repeated ones are shuffled."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = materialize(repeated, work_dir(docs.sparkSession, "repeated_ids"))
    if repeated.isEmpty():
        return docs
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    several = docs.join(repeated, "doc_id", "left_semi").withColumn("_copy", first).where("_copy = 1").select(*docs.columns)
    several = materialize(several, work_dir(docs.sparkSession, "first_rows"))
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(several)


def keep_one_of_each(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without near-duplicates: of every group of linked documents the one with the smallest id stays.

    Of rows that repeat a ``doc_id`` one stays as well, so that every id is unique afterwards.
    """
    docs = _one_row_per_id(docs)
    gone = similar_documents(docs, width).where("component_id <> doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def similar_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Link all ``documents`` whose five-word shingle sets are at least 80 % alike and name each one's group."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
