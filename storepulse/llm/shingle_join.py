"""Groups of documents that share most of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.columns import broadcast_if_small, column_function
from storepulse.llm.components import connected_components
from storepulse.llm.simhash import LOWER
from storepulse.scratch import Scratch

#: Least bits of the summary that rules out most pairs before their shingles are compared.
LEAST_BITS = 1024

#: Each group of partitions has this many, and a signature leaves out one of them.
PARTITIONS = 3

#: Groups of partitions beyond those that the guarantee needs, in exchange for signatures of nothing.
SPARE = 2

FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xBF58476D1CE4E5B9)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * MIXER
    return values ^ values >> np.uint64(29)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's different shingles of ``width`` words, A to Z in lower case.

    A text of fewer words is one shingle, and a text without words has none.
    """
    words = (text or "").encode().translate(LOWER).split()
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words], dtype=np.uint64)
    size = min(width, len(words))
    total = np.full(len(words) - size + 1 if size else 0, size, dtype=np.uint64)
    for at in range(size):
        total = total * FACTOR + hashes[at:at + len(total)]
    return np.unique(_mix(total))


def summary(hashes: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each of some bits.

    A shingle that only one of two sets has changes one bit, so the summaries
    differ in no more bits than the sets in shingles.  Large sets have more bits,
    a power of two that is at least twice their size.
    """
    bits = max(LEAST_BITS, 1 << (2 * len(hashes) - 1).bit_length())
    odd = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(bool)).tobytes()


def folded(summaries: list[bytes]) -> np.ndarray:
    """Summaries as rows of equal length: the longer ones as if made with the bits of the shortest."""
    words = min(map(len, summaries)) // 8
    return np.array([np.bitwise_xor.reduce(np.frombuffer(own, dtype=np.uint64).reshape(-1, words), axis=0)
                     for own in summaries])


@cache
def size_bands(most: int, percent: int) -> list[tuple[int, int, int]]:
    """Bands of set sizes, up to ``most``: smallest and largest size, and the shingles that may differ.

    Two sets whose intersection is at least ``percent`` of their union lie in
    the band in whose upper part, from its start on, the larger one lies.
    """
    bands, start = [], 1
    while start <= most:
        following = max(start + 1, start * 10_000 // percent ** 2)
        least = -(-start * percent // 100)
        bands.append((least, following - 1, 2 * (following - 1) * (100 - percent) // (100 + percent)))
        start = following
    return bands


def signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which any two similar, but not equal, sets have one in common.

    For each band that holds the set's size, the shingles are dealt over groups
    of three partitions.  There are so many groups that, if no more shingles
    differ than the band allows, some group has at most one different shingle.
    Two of its partitions are then equal, and every choice of two makes a signature.

    Two partitions without shingles say nothing.  Such signatures are left out
    unless the set has more groups with them than there are spare ones.
    """
    found = []
    size_limit = 1 << int(len(hashes) * 100 // percent).bit_length()
    for band, (least, most, differing) in enumerate(size_bands(size_limit, percent)):
        if not differing or not least <= len(hashes) <= most:
            continue
        groups = differing // 2 + 1 + SPARE
        salted = _mix(hashes ^ np.uint64(band + 1))
        at = ((salted >> np.uint64(20)) % np.uint64(groups * PARTITIONS)).astype(np.int64)
        sums = np.zeros(groups * PARTITIONS, dtype=np.uint64)
        np.add.at(sums, at, salted)
        counts = np.bincount(at, minlength=len(sums)).reshape(groups, PARTITIONS)
        sums = sums.reshape(groups, PARTITIONS)
        # What is left of the group when one partition is taken away, told apart by which one that is.
        chosen = sums.sum(axis=1, keepdims=True, dtype=np.uint64) - sums
        places = np.arange(sums.size, dtype=np.uint64).reshape(sums.shape) + np.uint64(band << 40)
        chosen = _mix(chosen + _mix(places * FACTOR))
        empty = counts.sum(axis=1, keepdims=True) == counts
        if np.count_nonzero(empty.any(axis=1)) <= SPARE:
            chosen = chosen[~empty]
        found.append(chosen.ravel())
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by signature, those whose signature occurs more than once."""
    held = None  # the last row, until the next one is known
    before = None
    for batch in batches:
        keys, nodes = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        if held is not None:
            keys, nodes = np.append(held[0], keys), np.append(held[1], nodes)
        if not len(keys):
            continue
        same = keys[1:] == keys[:-1]
        first = before is not None and before == keys[0]
        keep = np.append(first, same)[:-1] | same
        yield pa.RecordBatch.from_arrays([pa.array(keys[:-1][keep]), pa.array(nodes[:-1][keep])],
                                         ["signature", "node"])
        before = keys[-2] if len(keys) > 1 else before
        held = keys[-1:], nodes[-1:]
    if held is not None and before is not None and before == held[0][0]:
        yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1])], ["signature", "node"])


def _near_pairs(sides: list[list[dict]], percent: int) -> list[list[dict]]:
    """Per group, its pairs of members of different components that their summaries don't rule out."""
    found = []
    for members in sides:
        prints = folded([row["summary"] for row in members])
        sizes = np.array([row["size"] for row in members])
        labels = np.array([row["component"] for row in members])
        blocks = np.array([row["block"] for row in members])
        nodes, pairs = [row["node"] for row in members], []
        one_block = blocks.min() == blocks.max()
        for at in range(len(members) - 1):
            others = slice(at + 1, None)
            wanted = labels[others] != labels[at]
            if not one_block:
                wanted &= blocks[others] != blocks[at]
            rest = np.flatnonzero(wanted) + at + 1
            if not len(rest):
                continue
            differing = np.bitwise_count(prints[rest] ^ prints[at]).sum(axis=1, dtype=np.int64)
            near = differing * (100 + percent) <= (sizes[rest] + sizes[at]) * (100 - percent)
            pairs += [{"node": nodes[other], "other": nodes[at], "apart": apart}
                      for other, apart in zip(rest[near], differing[near])]
        found.append(pairs)
    return found


class _Join:
    """One similarity join: its parameters, and the tables that its steps share."""

    def __init__(self, documents: DataFrame, width: int, percent: int, together: int):
        self.texts = documents  # node, text
        self.width, self.percent, self.together = width, percent, together
        self.scratch = Scratch(documents.sparkSession, "shingle-join")

    def shingles_of(self, nodes: DataFrame, name: str) -> DataFrame:
        """The table ``nodes``, with the shingles of each one's text."""
        width = self.width
        hashes = column_function(lambda texts: [shingles(text, width).view(np.int64) for text in texts],
                                 pa.list_(pa.int64()), "array<long>")
        return (self.texts.join(broadcast_if_small(nodes), "node")
                .select(*nodes.columns, hashes("text").alias(name)))

    def buckets(self, nodes: DataFrame) -> DataFrame:
        """Signature and node of sets that share signatures, without buckets that repeat another's members."""
        width, percent = self.width, self.percent
        spread = column_function(lambda texts: [signatures(shingles(text, width), percent) for text in texts],
                                 pa.list_(pa.int64()), "array<long>")
        keys = (self.texts.join(broadcast_if_small(nodes), "node")
                .select(F.explode(spread("text")).alias("signature"), "node"))
        shared = self.scratch.write(keys.repartition("signature").sortWithinPartitions("signature")
                                    .mapInArrow(_repeated, "signature long, node long"), "shared")
        members = [F.sum(F.xxhash64(F.lit(seed), "node").cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
        different = (shared.groupBy("signature").agg(F.count("*").alias("members"), *members)
                     .groupBy("members", "sum1", "sum2").agg(F.min("signature").alias("signature")))
        buckets = self.scratch.write(shared.join(different.select("signature"), "signature"), "buckets")
        self.scratch.drop("shared")
        return buckets

    def likely(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The pairs of nodes that their summaries don't rule out."""
        one = sets.select("node", F.col("size").alias("mine"), F.col("summary").alias("_mine"))
        two = sets.select(F.col("node").alias("other"), F.col("size").alias("others"), F.col("summary").alias("_others"))
        differing = column_function(
            lambda rows: [np.bitwise_count(np.bitwise_xor(*folded([row["a"], row["b"]]))).sum() for row in rows],
            pa.int64(), "long")
        allowed = F.floor((F.col("mine") + F.col("others")) * (100 - self.percent) / (100 + self.percent))
        return (pairs.join(one, "node").join(two, "other")
                .filter(differing(F.struct(F.col("_mine").alias("a"), F.col("_others").alias("b"))) <= allowed)
                .select("node", "other"))

    def similar(self, pairs: DataFrame, name: str) -> DataFrame:
        """The pairs of nodes whose shingles are similar."""
        pairs = self.scratch.write(pairs, f"{name}-pairs")
        mine = self.shingles_of(pairs, "mine")
        others = self.shingles_of(pairs.select(F.col("other").alias("node")).distinct(), "others")
        both = mine.join(others.withColumnRenamed("node", "other"), "other")
        common = F.size(F.array_intersect("mine", "others"))
        union = F.size("mine") + F.size("others") - common
        return self.scratch.write(both.filter(100 * common >= self.percent * union).select("node", "other"), name)

    def first_pairs(self, buckets: DataFrame) -> DataFrame:
        """Each node with the one, of the smallest in its buckets, that it shares most buckets with."""
        smallest = buckets.groupBy("signature").agg(F.min("node").alias("other"))
        return (buckets.join(smallest, "signature").filter("node <> other")
                .groupBy("node", "other").count()
                .groupBy("node").agg(F.max_by("other", F.struct("count", "other")).alias("other")))

    def remaining_pairs(self, buckets: DataFrame, sets: DataFrame, components: DataFrame) -> DataFrame:
        """Pairs in a bucket that may be similar and aren't connected yet.

        Members of a crowded bucket are dealt over blocks, and every two blocks
        meet in a group of their own, so no group is larger than two blocks.
        """
        labelled = self.scratch.write(
            buckets.join(components, "node", "left")
            .select("signature", "node", F.coalesce("component", "node").alias("component")), "labelled")
        open_buckets = (labelled.groupBy("signature")
                        .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                             F.count("*").alias("members"))
                        .filter("low < high")
                        .select("signature", F.ceil(F.col("members") / self.together).cast("int").alias("blocks")))
        block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
        meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
            F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
        members = (labelled.join(open_buckets, "signature").withColumn("block", block)
                   .join(sets.select("node", "size", "summary"), "node")
                   .select("signature", F.explode(meetings).alias("meeting"), F.struct(
                       "node", "component", "block", "size", "summary").alias("member")))
        pair = pa.list_(pa.struct([("node", pa.int64()), ("other", pa.int64()), ("apart", pa.int64())]))
        percent = self.percent
        near = column_function(lambda groups: _near_pairs(groups, percent), pair,
                               "array<struct<node:long,other:long,apart:long>>")
        return (members.groupBy("signature", "meeting").agg(F.collect_list("member").alias("members"))
                .filter(F.size("members") > 1)
                .select(F.explode(near("members")).alias("pair"))
                .groupBy(F.greatest("pair.node", "pair.other").alias("node"),
                         F.least("pair.node", "pair.other").alias("other"))
                .agg(F.min("pair.apart").alias("apart")))


def _connect(links: DataFrame) -> DataFrame:
    return connected_components(links, Scratch(links.sparkSession, "shingle-links"))


def _unconnected(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose two nodes lie in different components."""
    mine = components.select("node", F.col("component").alias("mine"))
    others = components.select(F.col("node").alias("other"), F.col("component").alias("others"))
    return (pairs.join(mine, "node", "left").join(others, "other", "left")
            .filter(F.coalesce("mine", "node") != F.coalesce("others", "other")).select(pairs.columns))


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = 4, percent: int = 85, together: int = 1000) -> DataFrame:
    """Group documents whose sets of word shingles are alike.

    Two documents link if the shingles they share are at least ``percent`` of
    all that either has.  Returns the id, n_shingles (the size of its set) and
    component_id (the smallest id that can be reached over links, its own included).

    PartEnum signatures find the pairs: see :func:`signatures`.  Equal sets count
    once.  Each document is first compared with one partner that it shares many
    signatures with, then with the closest that it isn't connected to, and last
    with all that share a signature and still aren't connected.  So no link is
    missed, and no large group of copies is compared pair by pair.

    A null text, or one without words, has no shingles and links with nothing.
    Rows without an id are left out.  Rows that repeat an id are one document:
    what one of them links with, all do.  Ids are whole numbers.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text")
                             ).filter("node is not null")
    join = _Join(texts, shingle_words, percent, together)
    scratch = join.scratch

    def measure(batch: list) -> list[dict]:
        sets = [shingles(text, shingle_words) for text in batch]
        return [{"size": len(own), "digest": xxhash.xxh3_128_digest(own.tobytes()), "summary": summary(own)}
                for own in sets]

    kind = pa.struct([("size", pa.int64()), ("digest", pa.binary()), ("summary", pa.binary())])
    measure = column_function(measure, kind, "struct<size:long,digest:binary,summary:binary>")
    rows = scratch.write(texts.select("node", measure("text").alias("own")).select("node", "own.*"), "rows")
    filled = rows.filter("size > 0")
    sets = scratch.write(filled.groupBy("digest").agg(
        F.min("node").alias("node"), F.first("size").alias("size"), F.first("summary").alias("summary")), "sets")
    owners = scratch.write(
        rows.join(sets.select("digest", F.col("node").alias("owner")), "digest", "left")
        .select(F.col("node").alias("id"), "size", F.coalesce("owner", "node").alias("owner")), "owners")
    same_id = (owners.join(owners.groupBy("id").agg(F.min("owner").alias("other")), "id")
               .filter("owner <> other").select(F.col("owner").alias("node"), "other"))

    buckets = join.buckets(sets.select("node").distinct())
    first = join.similar(join.likely(join.first_pairs(buckets), sets), "first")
    links = scratch.write(first.unionByName(same_id), "links")
    components = _connect(links)
    pairs = scratch.write(join.remaining_pairs(buckets, sets, components), "pairs")
    closest = pairs.groupBy("node").agg(F.min_by("other", F.struct("apart", "other")).alias("other"))
    links = links.unionByName(join.similar(closest, "closest"))
    components = _connect(links)
    rest = _unconnected(pairs.select("node", "other"), components)
    links = links.unionByName(join.similar(rest.join(closest, ["node", "other"], "left_anti"), "rest"))
    components = _connect(links)
    return owners.join(components.withColumnRenamed("node", "owner"), "owner", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.coalesce("component", "owner").alias("component_id"))
