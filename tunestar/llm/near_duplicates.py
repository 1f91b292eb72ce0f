"""Near-duplicate documents by a chosen-path similarity join.

A document's set holds its distinct word shingles.  Documents of equal word
sequences are one class and are represented by their smallest id.  Each
representative has a signature of minwise tokens.  A tree starts with all of
them and branches every node by a few chosen positions of the signature:
documents with the same token there go on together, and a pair at the wanted
similarity is expected to share one child per step.  Nodes of at most
``NODE_LIMIT`` documents are compared exhaustively, larger ones branch further.
``TREES`` independent trees are searched, so a pair at the threshold is missed
with a probability of one in a thousand where nodes branch six times before they are
small enough, and of one in 25 at sixteen times.

A large group of near copies would stay together however often it branches.  So the
members of a large node are first held against its pivot, the document with the smallest id.
Those as similar as the threshold leave the tree.  By the triangle inequality of
the Jaccard distance, whatever is linked to one of them is not far from the pivot
either: these documents, the ring, go on in the tree, and are also compared with those that left.

Signatures only propose: documents that they connect are brought together once,
with their full texts, and links are confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.tables import stored
from tunestar.llm.wordhash import mix, shingle_hashes, slices, word_hashes
from tunestar.operators.components import connected_components

SIGNATURE = 128
TREES = 12
NODE_LIMIT = 1000
#: Documents proposed together are confirmed in one task's memory up to this many, else node by node.
CLUSTER_LIMIT = 1000
#: Documents of a pivot's group that are compared with as many others at once.
PART = 500

_SEEDS = np.random.default_rng(7).integers(1, 2**63, (2, SIGNATURE), dtype=np.uint64)
_SEEDS[1] |= np.uint64(1)


def _chosen(nodes: np.ndarray, threshold: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each node the signature positions it branches by, as (which nodes, position) for a first and a second choice.

    A node takes one position always and a second one as often as makes
    1 / threshold children per document on average.
    """
    draw = mix(nodes ^ np.uint64(0x5851F42D4C957F2D))
    second = (draw >> np.uint64(40)).astype(np.float64) / 2**24 < 1 / threshold - 1
    first_at = (draw % np.uint64(SIGNATURE)).astype(np.int64)
    second_at = (first_at + 1 + (draw >> np.uint64(20)).astype(np.int64) % (SIGNATURE - 1)) % SIGNATURE
    return [(np.arange(len(nodes)), first_at), (np.flatnonzero(second), second_at[second])]


def _child(nodes: np.ndarray, at: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(nodes * np.uint64(0x2545F4914F6CDD1D) + mix(at.astype(np.uint64) << np.uint64(32) | tokens.astype(np.uint64)))


def _sets(texts: list[str], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words and distinct shingles of each text."""
    words, starts = word_hashes(texts)
    for a, b in zip(starts[:-1], starts[1:]):
        own = words[a:b]
        yield own, np.unique(shingle_hashes(own, min(width, len(own)) or width))


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int, threshold: float) -> DataFrame:
    """Per document: size of its set, a key of its word sequence, its signature and its nodes below the roots."""
    roots = mix(np.arange(1, TREES + 1, dtype=np.uint64))
    branches = [(roots[i], int(p)) for which, at in _chosen(roots, threshold) for i, p in zip(which, at)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            for first, last in slices(texts):
                sizes, keys, sets = [], [], []
                for words, own in _sets(texts[first:last], width):
                    sizes.append(len(own))
                    keys.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest() if len(own) else None)
                    sets.append(own)
                full = np.flatnonzero(sizes)
                signature = np.zeros((len(sizes), SIGNATURE), np.uint32)
                if len(full):
                    flat = np.concatenate([sets[i] for i in full])
                    at = np.concatenate([[0], np.cumsum([sizes[i] for i in full])[:-1]])
                    for k in range(SIGNATURE):
                        signature[full, k] = np.minimum.reduceat((flat ^ _SEEDS[0, k]) * _SEEDS[1, k] >> np.uint64(32), at)
                nodes = np.stack([_child(np.full(len(sizes), root), np.full(len(sizes), p), signature[:, p]) for root, p in branches], 1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * len(branches)), pa.array(nodes.ravel().view(np.int64)))
                short = signature.astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, last - first), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array([row.tobytes() for row in short], pa.binary()), lists],
                    ["doc_id", "n_shingles", "words_key", "signature", "nodes"],
                )

    chosen = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return chosen.mapInArrow(run, "doc_id long, n_shingles long, words_key binary, signature binary, nodes array<long>")


def _branch(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Children of (node, doc_id, signature) rows."""
    for batch in batches:
        if batch.num_rows:
            nodes = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            ids = batch.column(1).to_numpy(zero_copy_only=False)
            tokens = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, SIGNATURE)
            for which, at in _chosen(nodes, threshold):
                yield pa.RecordBatch.from_arrays([pa.array(_child(nodes[which], at, tokens[which, at]).view(np.int64)), pa.array(ids[which])], ["node", "doc_id"])


def _near_pivot(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Of (pivot, doc_id, signature, pivot's signature) rows those near the pivot or in its ring.

    A signature may overrate a document near the pivot by four standard errors, and underrate one in the ring.
    """
    lowest = 2 * threshold - 1 - 4 * (threshold * (1 - threshold) / SIGNATURE) ** 0.5
    lowest = max(1 / SIGNATURE, lowest - 4 * (max(lowest, 0) * (1 - lowest) / SIGNATURE) ** 0.5)
    for batch in batches:
        if batch.num_rows:
            own, pivot = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, SIGNATURE) for i in (2, 3))
            alike = (own == pivot).mean(1)
            chosen = pa.array(np.flatnonzero(alike >= lowest))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(chosen), batch.column(1).take(chosen), pa.array(alike >= threshold).take(chosen)], ["pivot", "doc_id", "near"])


def _grouped(compare: Callable[[np.ndarray, list], list[tuple[int, int]]]) -> Callable:
    """Apply ``compare`` to runs of rows with the same first column; rows arrive sorted by it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, values = None, [], []
        for batch in batches:
            found: list[tuple[int, int]] = []
            for key, doc_id, value in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if key != group:
                    if len(ids) > 1:
                        found += compare(np.array(ids), values)
                    group, ids, values = key, [], []
                ids.append(doc_id)
                values.append(value)
            yield pa.RecordBatch.from_pylist([{"a": int(a), "b": int(b)} for a, b in found], schema=_LINKS)
        if len(ids) > 1:
            yield pa.RecordBatch.from_pylist([{"a": int(a), "b": int(b)} for a, b in compare(np.array(ids), values)], schema=_LINKS)

    return run


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _stars(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links from each id to the smallest id that it can reach in the matrix ``linked``."""
    labels = ids.copy()
    np.fill_diagonal(linked, True)
    while True:
        new = np.where(linked, labels[None, :], np.iinfo(np.int64).max).min(1)
        if (new == labels).all():
            return [(a, b) for a, b in zip(ids, labels) if a != b]
        labels = new


def _alike(threshold: float) -> Callable:
    """Links between documents whose signatures leave the threshold possible (four standard errors below it)."""
    least = SIGNATURE * (threshold - 4 * (threshold * (1 - threshold) / SIGNATURE) ** 0.5)

    def compare(ids: np.ndarray, signatures: list[bytes]) -> list[tuple[int, int]]:
        tokens = np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, SIGNATURE)
        same = np.stack([(tokens == row).sum(1) for row in tokens])
        return _stars(ids, same >= least)

    return compare


def _confirmed(width: int, percent: int) -> Callable:
    """Links between documents whose full sets reach the threshold."""

    def compare(ids: np.ndarray, texts: list[str]) -> list[tuple[int, int]]:
        sets = []
        for first, last in slices(texts):
            sets += [own for _, own in _sets(texts[first:last], width)]
        sizes = np.array([len(s) for s in sets])
        values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(inverse, kind="stable")
        owner = np.repeat(np.arange(len(sets)), sizes)[order]
        first = np.concatenate([[0], np.cumsum(counts)[:-1]])
        common = np.zeros((len(sets), len(sets)), np.float32)
        # Shingles of few documents add to each pair of them; shingles of many go through a matrix.
        for k in range(2, min(16, counts.max()) + 1):
            holders = owner[first[counts == k][:, None] + np.arange(k)]
            for i in range(k):
                for j in range(k):
                    np.add.at(common, (holders[:, i], holders[:, j]), 1)
        many = np.flatnonzero(counts > 16)
        for low in range(0, len(many), 4096):
            held = np.zeros((len(sets), 4096), np.float32)
            for column, k in enumerate(many[low : low + 4096].tolist()):
                held[owner[first[k] : first[k] + counts[k]], column] = 1
            common += held @ held.T
        common = common.astype(np.int64)
        return _stars(ids, 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))

    return compare


def _links(rows: DataFrame, compare: Callable) -> DataFrame:
    """Links that ``compare`` finds among the rows of each group (columns: group, doc_id, value)."""
    return rows.repartition(rows.columns[0]).sortWithinPartitions(rows.columns[0]).mapInArrow(_grouped(compare), "a long, b long")


def _pivot_links(groups: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links within the pivots' groups (pivot, doc_id, near): to the pivot, or else to those near it."""
    groups = stored(groups.groupBy("pivot", "doc_id").agg(F.max("near").alias("near")), "pivot-groups")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            pairs = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            for own, pivot in pairs:
                (_, a), (_, b) = _sets([own, pivot], width)
                common = len(np.intersect1d(a, b, assume_unique=True))
                found.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.bool_())], ["pivot", "doc_id", "linked"])

    both = groups.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
    held = both.select("pivot", "doc_id", "text", "pivot_text").mapInArrow(linked, "pivot long, doc_id long, linked boolean")
    held = stored(held.groupBy("pivot", "doc_id").agg(F.max("linked").alias("linked")).join(groups, ["pivot", "doc_id"]), "pivot-links")
    parts = [F.ceil(F.count_if(c) / PART).alias(name) for c, name in ((F.col("near"), "nears"), (~F.col("linked"), "opens"))]
    # Groups whose members all hold on to the pivot are done.
    rest = held.join(held.groupBy("pivot").agg(*parts).where("opens > 0"), "pivot")
    near = rest.where("near").select("pivot", "doc_id", F.expr("pmod(hash(doc_id), nears)").alias("a"), F.explode(F.expr("sequence(0L, opens - 1)")).alias("b"))
    others = rest.where("not linked").select("pivot", "doc_id", F.explode(F.expr("sequence(0L, nears - 1)")).alias("a"), F.expr("pmod(hash(doc_id), opens)").alias("b"))
    cells = near.unionByName(others).select(F.xxhash64("pivot", "a", "b").alias("cell"), "doc_id").distinct()
    found = _links(cells.join(texts, "doc_id").select("cell", "doc_id", "text"), _confirmed(width, percent))
    return held.where("linked and doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).unionByName(found)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more between their shingle sets.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable
    over links, the document's own included), one row per input row.  A document
    with fewer than ``width`` words has its whole sequence as its one shingle.
    Null, empty and blank texts have no set and no links.  Rows without an id get
    no links and a null component.  Long texts are compared whole; an empty table gives
    no rows; other columns are ignored.
    """
    threshold = percent / 100
    rows = stored(sketches(docs, id_col, text_col, width, threshold), "sketches")
    classes = (
        rows.where("words_key is not null and doc_id is not null")
        .groupBy("words_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"), F.first("nodes").alias("nodes"))
    )
    classes = stored(classes, "classes")
    signatures = classes.select(F.col("first_id").alias("doc_id"), "signature")

    members = stored(classes.select(F.explode("nodes").alias("node"), F.col("first_id").alias("doc_id")), "nodes")
    small = groups = None
    while True:
        sizes = members.groupBy("node").agg(F.count("*").alias("size"), F.min("doc_id").alias("pivot")).where("size > 1")
        shared = stored(members.join(sizes, "node"), "nodes")
        leaves = shared.where(F.col("size") <= NODE_LIMIT).select("node", "doc_id")
        small = leaves if small is None else small.unionByName(leaves)
        large = shared.where(F.col("size") > NODE_LIMIT)
        if large.isEmpty():
            break
        # A group meets its pivot once, however many nodes it is in.
        held = large.select("pivot", "doc_id").distinct().join(signatures, "doc_id")
        held = held.join(signatures.toDF("pivot", "pivot_signature"), "pivot").select("pivot", "doc_id", "signature", "pivot_signature")
        near = stored(held.mapInArrow(lambda b: _near_pivot(b, threshold), "pivot long, doc_id long, near boolean"), "near-pivots")
        groups = near if groups is None else groups.unionByName(near)
        left = large.join(near.where("near"), ["pivot", "doc_id"], "left_anti")
        wide = left.join(signatures, "doc_id").select("node", "doc_id", "signature")
        members = stored(wide.mapInArrow(lambda b: _branch(b, threshold), "node long, doc_id long").distinct(), "nodes")

    proposed = _links(small.join(signatures, "doc_id").select("node", "doc_id", "signature"), _alike(threshold))
    roots = connected_components(proposed)
    clusters = roots.unionByName(roots.select(F.col("root").alias("id"), "root").distinct()).select(F.col("id").alias("doc_id"), "root")
    sizes = clusters.groupBy("root").agg(F.count("*").alias("members"))
    clusters = stored(clusters.join(sizes, "root"), "clusters")
    nodewise = clusters.where(F.col("members") > CLUSTER_LIMIT).join(small.distinct(), "doc_id").select("doc_id", F.col("node").alias("block"))
    blocks = clusters.where(F.col("members") <= CLUSTER_LIMIT).select("doc_id", F.col("root").alias("block")).unionByName(nodewise)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    # All texts are dealt out once; what follows takes those with a partner in sight.
    wanted = blocks.select("doc_id") if groups is None else blocks.select("doc_id").unionByName(groups.select("doc_id"))
    texts = stored(texts.join(wanted.distinct().hint("shuffle_hash"), "doc_id"), "compared-texts")
    links = _links(texts.join(blocks, "doc_id").select("block", "doc_id", "text"), _confirmed(width, percent))
    if groups is not None:
        links = links.unionByName(_pivot_links(groups, texts, width, percent))
    linked = connected_components(links)

    classes = classes.select("words_key", "first_id").join(linked.withColumnRenamed("id", "first_id"), "first_id", "left")
    classes = classes.select("words_key", F.coalesce("root", "first_id").alias("root"))
    return rows.select("doc_id", "n_shingles", "words_key").join(classes, "words_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id")
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` without near duplicates: the smallest id of each group stays, with all its columns.

    Rows without an id or without words stay; of fully equal rows one stays.
    """
    found = stored(near_duplicates(docs, id_col, text_col, width, percent), "groups")
    others = found.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    kept = docs.join(others, id_col, "left_anti").select(docs.columns)
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates()
