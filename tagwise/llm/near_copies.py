"""Near duplicates of documents by weighted MinHash signatures."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.components import connect
from tagwise.llm.documents import portions, utf8
from tagwise.llm.groups import join_groups
from tagwise.session import checked_broadcast, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Texts with a similarity of 0.8 agree in a whole band of five values with a
# probability of 0.33, and in at least one of 24 bands with 0.9999.
BANDS = 24
BAND_VALUES = 5
VALUES = BANDS * BAND_VALUES
# Cells of a text's outline, which counts its shingles by hash.
CELLS = 1024
# Shingles that can count as frequent, at most.
FREQUENT_SHINGLES = 50_000
BROADCAST_IDS = 500_000
BROADCAST_OUTLINES = 20_000

STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all their bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fraction(x: np.ndarray) -> np.ndarray:
    """64-bit integers as numbers from 0 to below 1."""
    return (x >> np.uint64(11)) * 2.0**-53


def shingles(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the five-word shingles of a text, and their counts.

    A shorter text is one shingle; a text without words has none.
    """
    words = text.split()
    if not words:
        return np.array([], np.uint64), np.array([], np.int64)
    single = mix(np.fromiter(map(zlib.crc32, words), np.uint64, len(words)))
    width = min(SHINGLE_WORDS, len(words))
    joined = np.zeros(len(words) - width + 1, np.uint64)
    for at in range(width):
        joined = joined * STEP + single[at : at + len(joined)]
    return np.unique(mix(joined), return_counts=True)


def bag_signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Weighted MinHash signatures of multisets, a row of ``VALUES`` per bag.

    Each element has a Poisson process of points over its weight, cut into
    intervals that double in length: [0, 1), [1, 2), [2, 4), ... Points come in
    order of their value; each falls on a random weight of its interval and
    counts only in bags where the element weighs more. A point belongs to one
    random place of the signature, which keeps its smallest value, so two bags
    agree in a place with the probability of their weighted Jaccard similarity.
    Only points below a bound that is likely to fill the signature are drawn;
    bags with a gap are drawn again with a higher bound.
    """
    result = np.full((len(bags), VALUES), np.inf)
    sums = np.array([max(1, counts.sum()) for _, counts in bags], float)
    bound = (np.log(VALUES) + 3) / sums
    open_bags = np.array([at for at, (hashes, _) in enumerate(bags) if len(hashes)], int)
    while len(open_bags):
        element = np.concatenate([bags[b][0] for b in open_bags])
        weight = np.concatenate([bags[b][1] for b in open_bags]).astype(float)
        bag = np.repeat(open_bags, [len(bags[b][0]) for b in open_bags])
        level = 0
        while len(element):
            start, length = (0.0, 1.0) if level == 0 else (2.0 ** (level - 1), 2.0 ** (level - 1))
            inside = weight > start
            element, weight, bag = element[inside], weight[inside], bag[inside]
            seed, heavy, owner = mix(element + np.uint64(level)), weight, bag
            value = np.zeros(len(seed))
            while len(seed):
                seed = mix(seed + STEP)
                value = value - np.log1p(-fraction(seed)) / (length * VALUES)
                near = value < bound[owner]
                seed, heavy, owner, value = seed[near], heavy[near], owner[near], value[near]
                other = mix(seed ^ STEP)
                counts = start + length * fraction(other) < heavy
                place = (mix(other) % np.uint64(VALUES)).astype(np.int64)
                np.minimum.at(result, (owner[counts], place[counts]), value[counts])
            level += 1
        open_bags = open_bags[np.isinf(result[open_bags]).any(1)]
        bound[open_bags] *= 2
    return result


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    values = signatures.view(np.uint64).reshape(len(signatures), BANDS, BAND_VALUES)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
    for at in range(BAND_VALUES):
        keys = mix(keys * STEP + values[:, :, at])
    return keys.view(np.int64)


def bag_name(bag: tuple[np.ndarray, np.ndarray]) -> bytes | None:
    """128-bit name of a multiset of shingles; null for an empty one."""
    hashes, counts = bag
    return hashlib.blake2b(hashes.tobytes() + counts.tobytes(), digest_size=16).digest() if len(hashes) else None


def sign_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, bag, words, keys``: each document's bag of shingles, how many it
    holds, and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in portions(batch["text"]):
                part = batch.slice(*run)
                bags = [shingles(text.as_py()) for text in part["text"]]
                names = [bag_name(b) for b in bags]
                keys = [k.tolist() if name else [] for k, name in zip(band_keys(bag_signatures(bags)), names)]
                sizes = pa.array([int(counts.sum()) for _, counts in bags], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(names, pa.binary()), sizes, pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "bag", "words", "keys"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))
    return texts.mapInArrow(sign, "doc_id long, bag binary, words long, keys array<long>")


def group_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near duplicates of each document.

    Documents are linked when the weighted Jaccard similarity of their
    five-word shingles is at least ``similarity``; a class is what links
    connect. Texts with the same shingles are one node, however many copies
    there are. Nodes that share a signature band are candidates. First the most
    central node of a band, the one that meets most others in all its bands, is
    held against the rest of the band by their exact shingles. That joins a
    group of copies without expanding it into pairs. Strays, the nodes then in
    another class than the centre of one of their bands, are held against every
    node of another class with which they share one of their rarest shingles,
    unless too little follows it in either text for the similarity, or their
    outlines rule it out. Any two similar texts pass, so no link between
    candidates is lost.

    Returns ``doc_id, class_id, class_size``, a row per input row. ``class_id``
    is the smallest ``doc_id`` of the class. A text without words, null
    included, is in a class of its own. Repeated rows are copies.
    """
    signed, _ = materialize(sign_documents(docs), "signatures")
    nodes = signed.where("bag is not null").groupBy("bag").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("words").alias("words"),
        F.first("keys").alias("keys"),
    )
    nodes, _ = materialize(nodes, "distinct-texts")
    links = _link_nodes(docs, nodes, similarity)
    roots = connect(links) if links is not None else None
    classed = nodes.select("bag", "doc_id", "copies")
    if roots is not None:
        classed = classed.join(roots.withColumnRenamed("node", "bag"), "bag", "left")
    else:
        classed = classed.withColumn("root", F.lit(None).cast("binary"))
    classed, _ = materialize(classed.withColumn("root", F.coalesce("root", "bag")), "classed-texts")
    classes = classed.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size"), F.count("*").alias("texts")
    )
    classes, _ = materialize(classes, "classes")
    texts = join_groups(classed, classes, "root", "texts", classed.count())
    texts, _ = materialize(texts.select("bag", "class_id", "class_size", "copies"), "text-classes")
    found = join_groups(signed.select("doc_id", "bag"), texts, "bag", "copies", signed.count())
    alone = F.col("bag").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("class_size")).cast("long").alias("class_size"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of each class, all columns kept.

    Rows without an id stay.
    """
    later = group_near_copies(docs).where("doc_id != class_id").select("doc_id").distinct()
    later, _ = materialize(later, "near-copies")
    return docs.join(checked_broadcast(later, limit=BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def _link_nodes(docs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame | None:
    """Links ``a, b`` between similar nodes, enough to connect their classes."""
    keyed = nodes.select(F.explode("keys").alias("key"), "bag", "words")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    sizes, _ = materialize(sizes, "shared-bands")
    shared, _ = materialize(
        join_groups(keyed, sizes, "key", "size", BANDS * nodes.count()).where("size is not null"), "band-members"
    )
    central = shared.groupBy("bag").agg(F.sum("size").alias("met"))
    central, _ = materialize(central, "candidate-texts")
    central = checked_broadcast(central, limit=BROADCAST_IDS)
    members = shared.join(central, "bag")
    total = shared.count()
    if not total:
        return None
    bags = _bags_of(docs, nodes.join(central, "bag", "left_semi"))
    centres = members.groupBy("key").agg(
        F.max(F.struct("met", "bag", "words")).alias("centre"), F.first("size").alias("held")
    )
    members = join_groups(members, centres, "key", "held", total)
    members = members.select(
        "key", "bag", "words", "met", F.col("centre.bag").alias("centre"), F.col("centre.words").alias("centre_words")
    )
    members, _ = materialize(members, "centred-members")
    pairs = members.selectExpr("centre a", "centre_words words_a", "bag b", "words words_b")
    links, _ = materialize(_similar(pairs, bags, similarity), "new-links")
    # Strays are in another class than the centre of some band of theirs.
    roots = checked_broadcast(connect(links), limit=BROADCAST_IDS)
    own, main = roots.toDF("bag", "root"), roots.toDF("centre", "main")
    placed = members.join(own, "bag", "left").join(main, "centre", "left")
    strays = placed.where(F.coalesce("root", "bag") != F.coalesce("main", "centre")).select("bag").distinct()
    strays, _ = materialize(strays, "strays")
    rare = _rare_shingles(bags, similarity).join(own, "bag", "left")
    rare, _ = materialize(rare.withColumn("root", F.coalesce("root", "bag")), "rare-shingles")
    near = F.least("words_a", "words_b") >= similarity * F.greatest("words_a", "words_b")
    first = rare.join(checked_broadcast(strays, limit=BROADCAST_IDS), "bag", "left_semi")
    first = first.selectExpr("shingle", "bag a", "words words_a", "root root_a", "rest rest_a")
    pairs = first.join(rare.selectExpr("shingle", "bag b", "words words_b", "root root_b", "rest rest_b"), "shingle")
    # Two texts share no more than what follows their first common shingle.
    enough = F.least("rest_a", "rest_b") * (1 + similarity) + 1e-6 >= similarity * (F.col("words_a") + F.col("words_b"))
    pairs = pairs.where(near & enough & (F.col("root_a") != F.col("root_b"))).drop("shingle", "rest_a", "rest_b")
    pairs, _ = materialize(_alike_in_outline(pairs, bags, similarity), "alike-in-outline")
    new, _ = materialize(_similar(pairs, bags, similarity), "new-links")
    return links.union(new)


def _distinct_pairs(pairs: DataFrame, similarity: float) -> DataFrame:
    """Each pair ``a, b`` once, with ``words_a`` and ``words_b``, unless these
    sizes differ too much for the similarity."""
    near = F.least("words_a", "words_b") >= similarity * F.greatest("words_a", "words_b")
    first, second = (F.struct(F.col(x).alias("bag"), F.col(f"words_{x}").alias("words")) for x in "ab")
    pairs = pairs.where(near & (F.col("a") != F.col("b")))
    pairs = pairs.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
    return pairs.selectExpr("a.bag a", "a.words words_a", "b.bag b", "b.words words_b").distinct()


def outline(shingles: np.ndarray, counts: np.ndarray) -> bytes:
    """How many shingles of a multiset fall on each of ``CELLS`` cells, up to 255.

    What two multisets share they share cell by cell, so the smaller numbers of
    their cells add up to no less than their overlap, unless a cell is full.
    """
    cells = np.bincount((shingles % np.uint64(CELLS)).astype(np.int64), counts, CELLS)
    return np.minimum(cells, 255).astype(np.uint8).tobytes()


def may_be_similar(own: bytes, other: bytes, words: int, similarity: float) -> bool:
    """Whether two multisets of ``words`` shingles together can have the
    similarity, as far as their outlines tell."""
    least = np.minimum(np.frombuffer(own, np.uint8), np.frombuffer(other, np.uint8))
    return bool((least == 255).any() or least.sum(dtype=np.int64) * (1 + similarity) + 1e-6 >= similarity * words)


def _alike_in_outline(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose outlines, a fraction of the size of their shingles, allow the similarity."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                outline(np.frombuffer(own.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.int32))
                for own, counts in zip(batch["shingles"], batch["counts"])
            ]
            yield pa.RecordBatch.from_arrays([batch["bag"], pa.array(found, pa.binary())], ["bag", "outline"])

    def compare(own: pa.Array, other: pa.Array, words: pa.Array) -> pa.Array:
        rows = zip(own.to_pylist(), other.to_pylist(), words.to_pylist())
        return pa.array([may_be_similar(*row, similarity) for row in rows], pa.bool_())

    outlines, _ = materialize(bags.mapInArrow(draw, "bag binary, outline binary"), "outlines")
    outlines = checked_broadcast(outlines, limit=BROADCAST_OUTLINES)
    pairs = _distinct_pairs(pairs, similarity)
    pairs = pairs.join(outlines.toDF("a", "outline_a"), "a").join(outlines.toDF("b", "outline_b"), "b")
    alike = F.arrow_udf(compare, "boolean")("outline_a", "outline_b", F.col("words_a") + F.col("words_b"))
    return pairs.where(alike).select("a", "words_a", "b", "words_b")


def _rare_shingles(bags: DataFrame, similarity: float) -> DataFrame:
    """``bag, words, shingle, rest``: the rarest shingles of each multiset, enough
    that any two with the similarity have one of these in common.

    Shingles have one order, frequent ones last. What comes after the first ones
    weighs less than the part that two similar multisets share, so the first
    shingle that they share is among these in both. ``rest`` is what the
    multiset holds from this shingle on.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch["shingles"]:
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(value.as_py(), np.int64))], ["shingle"])

    total = bags.agg(F.sum(F.length("shingles") / 8)).first()[0] or 0
    times = bags.select("shingles").mapInArrow(spread, "shingle long").groupBy("shingle").count()
    # No more than FREQUENT_SHINGLES can be over this bound.
    times = times.where(F.col("count") > max(20, total / FREQUENT_SHINGLES)).toPandas().sort_values("shingle")
    frequent = bags.sparkSession.sparkContext.broadcast((times["shingle"].to_numpy(np.int64), times["count"].to_numpy(np.int64)))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_times = frequent.value
        for batch in batches:
            for bag, shingles, counts in zip(batch["bag"], batch["shingles"], batch["counts"]):
                own, weights = np.frombuffer(shingles.as_py(), np.int64), np.frombuffer(counts.as_py(), np.int32)
                often = np.zeros(len(own), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    often = np.where(known[at] == own, known_times[at], 0)
                order = np.lexsort((own, often))
                words = int(weights.sum())
                enough = np.searchsorted(np.cumsum(weights[order]), (1 - similarity) * words + 1e-6, "right") + 1
                chosen = own[order[:enough]]
                rest = words - np.cumsum(weights[order[:enough]]) + weights[order[:enough]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([bag.as_py()] * len(chosen), pa.binary()),
                        pa.array(np.full(len(chosen), words)),
                        pa.array(chosen),
                        pa.array(rest.astype(np.int64)),
                    ],
                    ["bag", "words", "shingle", "rest"],
                )

    return bags.mapInArrow(choose, "bag binary, words long, shingle long, rest long")


def _bags_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``bag, shingles, counts`` of nodes that have candidates."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in portions(batch["text"]):
                bags = [shingles(text.as_py()) for text in batch["text"].slice(*run)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([bag_name(b) for b in bags], pa.binary()),
                        pa.array([b[0].tobytes() for b in bags], pa.binary()),
                        pa.array([b[1].astype(np.int32).tobytes() for b in bags], pa.binary()),
                    ],
                    ["bag", "shingles", "counts"],
                )

    wanted, _ = materialize(nodes.select("bag", "doc_id"), "candidate-ids")
    ids = checked_broadcast(wanted.select("doc_id"), limit=BROADCAST_IDS)
    texts = docs.select("doc_id", utf8().alias("text")).join(ids, "doc_id", "left_semi")
    schema = "bag binary, shingles binary, counts binary"
    found = texts.select("text").mapInArrow(collect, schema)
    unnamed = wanted.where("doc_id is null").select("bag")
    if not unnamed.isEmpty():
        # Texts that only rows without an id hold are found by their bags.
        others = docs.where("doc_id is null").select(utf8().alias("text")).mapInArrow(collect, schema)
        found = found.union(others.join(checked_broadcast(unnamed, limit=BROADCAST_IDS), "bag", "left_semi"))
    return materialize(found.dropDuplicates(["bag"]), "candidate-shingles")[0]


def _similar(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` whose multisets overlap enough. Only multisets of some pair
    are sent to be compared."""
    pairs, _ = materialize(_distinct_pairs(pairs, similarity).select("a", "b"), "compared-pairs")

    def overlap(*columns: pa.Array) -> pa.Array:
        found = []
        for row in zip(*columns):
            own, own_counts, other, other_counts = (
                np.frombuffer(x.as_py(), kind) for x, kind in zip(row, (np.uint64, np.int32) * 2)
            )
            _, here, there = np.intersect1d(own, other, assume_unique=True, return_indices=True)
            common = np.minimum(own_counts[here], other_counts[there]).sum()
            found.append(common / (own_counts.sum() + other_counts.sum() - common))
        return pa.array(found, pa.float64())

    def compared(side: str) -> DataFrame:
        own = checked_broadcast(pairs.select(side).distinct(), limit=BROADCAST_IDS)
        return bags.toDF(side, f"shingles_{side}", f"counts_{side}").join(own, side, "left_semi")

    first, second = compared("a"), compared("b")
    alike = F.arrow_udf(overlap, "double")("shingles_a", "counts_a", "shingles_b", "counts_b")
    return pairs.join(second, "b").join(first, "a").where(alike >= similarity).select("a", "b")
