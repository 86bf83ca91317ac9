"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets.

Each distinct shingle set gets two small collections of hash pairs.  Every pair
from the first collection combined with every pair from the second is a table
key, so 49 tables of four hashes need only 28 MinHash values.  Sets that share
a key are candidates; bounds that never drop a link spare the hopeless ones, and
a link counts only if the whole sets are similar enough.

Large groups never meet in one task and don't become all pairs: equal sets are
one node, and in each round a few leaders per key are compared with the others
of the key that aren't yet in the same component.  The number of leaders grows
by round, until all nodes that share a key are in one component or compared.
A shingle that no other candidate has can't be shared, so the count of the
others bounds every overlap.  That spares most comparisons within large families
of copies that were each edited a little too much, and loses no link.  What the
first leaders leave open is also held as its difference from one set of the
family: two sets whose differences can't have enough in common aren't compared.

A null or blank text has no shingles and no links.  A row without an id stays
by itself and is kept.  Rows that repeat an id share its component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.stages import stored
from ledgerlens.llm.words import MIX, hashed_words, mixed, slices

SHINGLE_WORDS = 5
SIDE = 7
PAIR = 2
HASHES = 2 * SIDE * PAIR
#: Every round costs a dozen exchanges, however few sets are left, so the leaders of a key grow quickly.
LEADERS_GROWTH = 16
BASE_STEPS = 2
DIFFERENCE = ("base", "apart", "loose")
SIDES = ("sides_a", "sides_b")
#: What is known of a set once its key had its first leader, and the types.
LATER = dict.fromkeys(DIFFERENCE, "long") | dict.fromkeys(SIDES, "array<long>")
#: Bytes of text whose codes a task holds at a time.
SLICE = 4 << 20

_random = np.random.default_rng(8_128)
_FACTORS = _random.integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(1, 1 << 63, HASHES, np.uint64)
_PLACES = _random.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingle codes, sorted within each text, and where each text's begin (one more at the end)."""
    words = hashed_words(texts)
    counts = words.counts()
    begins = np.concatenate([[0], np.cumsum(counts)])
    codes = np.zeros(len(words.code), np.uint64)
    left = np.repeat(begins[1:], counts) - np.arange(len(words.code))  # words from here to the text's end
    padded = np.concatenate([words.code, np.zeros(SHINGLE_WORDS, np.uint64)])
    for i, place in enumerate(_PLACES):
        codes += np.where(left > i, padded[i : i + len(codes)] * place, np.uint64(i))
    full = (left >= SHINGLE_WORDS) | (np.repeat(counts, counts) < SHINGLE_WORDS) & (left == np.repeat(counts, counts))
    codes = mixed(codes[full])
    ends = np.concatenate([[0], np.cumsum(full)])[begins]
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        codes[a:b].sort()
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:] != codes[:-1]
    new[ends[:-1][ends[:-1] < len(codes)]] = True
    return codes[new], np.concatenate([[0], np.cumsum(new)])[ends]


SKETCH = (
    T.StructType()
    .add("n_shingles", T.LongType())
    .add("set_a", T.LongType())
    .add("set_b", T.LongType())
    .add("sides_a", T.ArrayType(T.LongType()))
    .add("sides_b", T.ArrayType(T.LongType()))
)


@F.arrow_udf(SKETCH)
def sketch_of(texts: pa.Array) -> pa.Array:
    """Size of the shingle set, a 128-bit digest of it, and the two collections of hash pairs."""
    return pa.concat_arrays([_sketches(texts[part]) for part in slices(texts, SLICE) or [slice(0)]])


def _sketches(texts: pa.Array) -> pa.Array:
    codes, begins = shingle_sets(texts)
    sizes = np.diff(begins)
    some = np.flatnonzero(sizes)
    at = begins[:-1][some]
    digest = np.zeros((2, len(texts)), np.uint64)
    minima = np.zeros((len(texts), HASHES), np.uint32)
    if len(some):
        digest[0, some] = np.add.reduceat(codes, at)
        digest[1, some] = np.add.reduceat(mixed(codes ^ MIX), at)
        for i in range(HASHES):
            minima[some, i] = np.minimum.reduceat(((codes ^ _MASKS[i]) * _FACTORS[i]) >> np.uint64(32), at)
    pairs = minima.reshape(len(texts), 2, SIDE, PAIR).astype(np.uint64)
    sides = mixed((pairs[..., 0] << np.uint64(32) | pairs[..., 1]) + np.arange(2 * SIDE, dtype=np.uint64).reshape(2, SIDE) * MIX).view(np.int64)
    steps = pa.array(np.arange(0, len(texts) * SIDE + 1, SIDE), pa.int32())
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes, pa.int64()),
            pa.array(digest[0].view(np.int64)),
            pa.array(digest[1].view(np.int64)),
            *(pa.ListArray.from_arrays(steps, pa.array(np.ascontiguousarray(sides[:, i]).ravel())) for i in (0, 1)),
        ],
        ["n_shingles", "set_a", "set_b", "sides_a", "sides_b"],
    )


SET = T.StructType().add("size", T.LongType()).add("folded", T.BinaryType()).add("codes", T.BinaryType())


@F.arrow_udf(SET)
def set_of(texts: pa.Array) -> pa.Array:
    """The whole shingle set: its size, a folded form of about a byte for each code, and all codes sorted.

    The folded form has a power of two of cells, each the sum of a byte of every
    code dealt to it.  A code that only one of two sets has changes one cell at
    most, so sets differ in at least as many codes as cells.
    """
    return pa.concat_arrays([_sets(texts[part]) for part in slices(texts, SLICE) or [slice(0)]])


def _sets(texts: pa.Array) -> pa.Array:
    codes, begins = shingle_sets(texts)
    sizes = np.diff(begins)
    widths = np.array([1 << int(n - 1).bit_length() if n else 0 for n in sizes], np.int64)
    offsets = np.concatenate([[0], np.cumsum(widths)])
    cells = (codes & np.repeat(np.maximum(widths, 1) - 1, sizes).astype(np.uint64)).astype(np.int64) + np.repeat(offsets[:-1], sizes)
    sums = np.bincount(cells, (codes >> np.uint64(32)) & np.uint64(255), int(offsets[-1])).astype(np.int64)
    data, folded = codes.tobytes(), sums.astype(np.uint8).tobytes()
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes, pa.int64()),
            pa.array([folded[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.binary()),
            pa.array([data[8 * a : 8 * b] for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())], pa.binary()),
        ],
        ["size", "folded", "codes"],
    )


@F.arrow_udf(T.LongType())
def least_difference(a: pa.Array, b: pa.Array) -> pa.Array:
    """A number of codes in which two folded sets differ at least."""
    out = []
    for x, y in zip(a, b, strict=True):
        x, y = np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)
        width = min(len(x), len(y))
        x, y = (v if len(v) == width else v.reshape(-1, width).sum(axis=0, dtype=np.uint8) for v in (x, y))
        out.append(int(np.count_nonzero(x != y)))
    return pa.array(out, pa.int64())


@F.arrow_udf(T.LongType())
def shared_codes(a: pa.Array, b: pa.Array) -> pa.Array:
    """Number of codes that two sorted sets have in common."""
    out = []
    for x, y in zip(a, b, strict=True):
        both = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)]))
        out.append(int((both[1:] == both[:-1]).sum()))
    return pa.array(out, pa.int64())


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def short_codes(codes: pa.Array) -> pa.Array:
    """The upper half of each code of a set."""
    ends = np.cumsum([0] + [len(x.as_buffer()) // 8 for x in codes])
    halves = np.frombuffer(b"".join(codes.to_pylist()), np.int32)[1::2]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(halves))


def common_shingles(sets: DataFrame) -> DataFrame:
    """Per node at least as many shingles as any of its sets can share with another node.

    Counts codes that occur at other nodes too.  Halved codes that collide, and
    nodes with several sets, only raise the count.
    """
    codes = sets.select("node", F.explode(short_codes("codes")).alias("code"))
    places = codes.groupBy("code").agg(F.min("node").alias("node"), F.max("node").alias("last"), F.count("*").alias("own"))
    own = places.where("node = last").groupBy("node").agg(F.sum("own").alias("own"))
    sizes = sets.groupBy("node").agg(F.sum("size").alias("size"))
    return sizes.join(own, "node", "left").select("node", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))


@F.arrow_udf(T.ArrayType(T.LongType()))
def differing_codes(a: pa.Array, b: pa.Array) -> pa.Array:
    """The codes that only one of two sorted sets has."""
    out = [np.setxor1d(np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64), True) for x, y in zip(a, b, strict=True)]
    ends = np.cumsum([0] + [len(codes) for codes in out])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *out])))


def differences(live: DataFrame, sets: DataFrame) -> DataFrame:
    """Per node a ``base``, in how many codes the two differ (``apart``), and how many of those others can share (``loose``).

    A family's nodes mostly get the same base: the least edited node within a
    few steps over common keys.  Two sets that differ from one base in ``d``
    and ``e`` codes, ``s`` of them the same, differ from each other in
    ``d + e - 2 s``.  Nodes with several sets get no base.
    """
    places = live.select("key", "node").distinct()
    best = live.select("node", F.struct((1 - F.col("common") / F.col("size")).alias("e"), F.xxhash64("node").alias("h"), "node").alias("best")).distinct()
    for _ in range(BASE_STEPS):
        near = places.join(best, "node").groupBy("key").agg(F.min("best").alias("best"))
        best = stored(places.join(near, "key").groupBy("node").agg(F.min("best").alias("best")), "bases")
    single = sets.groupBy("node").agg(F.count("*").alias("n")).where("n = 1").select("node")
    single = sets.join(single, "node").select("node", "codes")
    pairs = best.select("node", F.col("best.node").alias("base")).join(single.select(F.col("node").alias("base"), F.col("codes").alias("base_codes")), "base")
    codes = stored(pairs.join(single, "node").select("node", "base", differing_codes("codes", "base_codes").alias("codes")), "differences")
    alone = codes.select("node", "base", F.explode("codes").alias("code")).groupBy("base", "code").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    alone = alone.where("node = last").groupBy("node").agg(F.count("*").alias("alone"))
    apart = F.size("codes").cast("long")
    return codes.join(alone, "node", "left").select("node", "base", apart.alias("apart"), (apart - F.coalesce("alone", F.lit(0))).alias("loose"))


def leader_pairs(live: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """Each node with the leaders of its keys, as ``a`` and ``b``, where the two may be similar enough.

    Once the keys of a node are known, a pair is made only under the first key
    that both have, however many they share.  There the two stay together until
    one of them leads or both are in one component.
    """
    least_apart = F.col("apart") + F.col("lead_apart") - 2 * F.least("loose", "lead_loose")
    too_far = (F.col("base") == F.col("lead_base")) & ((100 + percent) * least_apart > (100 - percent) * (F.col("size") + F.col("lead_size")))
    first_key = F.xxhash64(*(F.get(F.array_intersect(c, f"lead_{c}"), F.lit(0)) for c in SIDES))
    elsewhere = F.col("sides_a").isNotNull() & F.col("lead_sides_a").isNotNull() & (F.col("key") != first_key)
    return (
        live.join(leaders, "key")
        .where("component != leads")
        .where((100 + percent) * F.least("common", "lead_common") >= percent * (F.col("size") + F.col("lead_size")))
        .where(~F.coalesce(too_far, F.lit(False)))
        .where(~elsewhere)
        .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
    )


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets share at least ``percent`` of their union."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("size").alias(f"n_{side}"), F.col("folded").alias(f"folded_{side}")), side)
    pairs = pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    pairs = pairs.where((100 + percent) * least_difference("folded_a", "folded_b") <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
    pairs = pairs.select("a", "b")
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("size").alias(f"n_{side}"), F.col("codes").alias(f"codes_{side}")), side)
    pairs = pairs.withColumn("both", shared_codes("codes_a", "codes_b"))
    return pairs.where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b").distinct()


def near_duplicate_components(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): set size, smallest reachable id, and whether to keep it."""
    sketches = stored(docs.select("doc_id", sketch_of("text").alias("s")).select("doc_id", "s.*"), "sketches")
    digest = ["n_shingles", "set_a", "set_b"]
    nodes = stored(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*digest)
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in SIDES)),
        "shingle-nodes",
    )
    # One id may stand on several texts; then it is one node for each set, and they share a component.
    keys = (
        nodes.select("node", "copies", "sides_b", F.explode("sides_a").alias("a"))
        .select("node", "copies", "a", F.explode("sides_b").alias("b"))
        .select("node", "copies", F.xxhash64("a", "b").alias("key"))
    )
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("key")
    live = stored(keys.join(shared, "key").withColumn("component", F.col("node")), "shared-keys")
    wanted = live.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(
        docs.select("doc_id", "text").join(wanted, "doc_id").select(F.col("doc_id").alias("node"), set_of("text").alias("s")).select("node", "s.*"),
        "shingle-sets",
    )
    bounds = nodes.groupBy("node").agg(F.min("n_shingles").alias("size")).join(common_shingles(sets), "node")
    live = live.join(bounds.where(100 * F.col("common") >= percent * F.col("size")), "node")
    live = stored(live.select("*", *(F.lit(None).cast(kind).alias(c) for c, kind in LATER.items())), "bounded-keys")
    links = None
    leaders_per_key = 1
    roots = None
    while not live.isEmpty():
        slot = F.pmod(F.xxhash64("node", F.lit(leaders_per_key)), F.lit(leaders_per_key))
        edited = 1 - F.col("common") / F.col("size")  # the least edited set of a family links with the most others
        leaders = live.groupBy("key", slot.alias("slot")).agg(
            F.min(F.struct(edited.alias("e"), (-F.col("copies")).alias("c"), F.xxhash64("node").alias("h"), "node", "component", "size", "common", *LATER)).alias("l")
        ).select("key", F.col("l.node").alias("leader"), F.col("l.component").alias("leads"), *(F.col(f"l.{c}").alias(f"lead_{c}") for c in ("size", "common", *LATER)))
        leaders = stored(leaders, "leaders")
        found = stored(similar_pairs(leader_pairs(live, leaders, percent).distinct(), sets, percent), "near-duplicate-links")
        links = found if links is None else links.unionByName(found)
        rest = live.join(leaders.select("key", F.col("leader").alias("node")), ["key", "node"], "left_anti")
        if not found.isEmpty():
            roots = connected_components(links)
            rest = rest.drop("component").join(roots.select(F.col("id").alias("node"), F.col("root").alias("component")), "node", "left")
            rest = rest.withColumn("component", F.coalesce("component", "node")).select(live.columns)
        open_keys = rest.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
        live = stored(rest.join(open_keys, "key", "left_semi"), "shared-keys")
        if leaders_per_key == 1:  # what one leader for each key didn't settle
            single = nodes.groupBy("node").agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in SIDES)).where("n = 1")
            known = live.drop(*LATER).join(differences(live, sets), "node", "left").join(single, "node", "left")
            live = stored(known.select(live.columns), "shared-keys")
        leaders_per_key *= LEADERS_GROWTH
    members = nodes.select(*digest, F.col("node"), "copies")
    if roots is not None:
        members = members.join(roots.select(F.col("id").alias("node"), "root"), "node", "left")
        members = members.select(*digest, "copies", "node", F.coalesce("root", "node").alias("root"))
    else:
        members = members.withColumn("root", F.col("node"))
    moved = members.where("copies > 1 OR root != node").select(*digest, "root")
    component = F.coalesce("root", "doc_id")
    return sketches.select("doc_id", *digest).join(moved, digest, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        (F.col("doc_id").isNull() | (component == F.col("doc_id"))).alias("kept"),
    )
