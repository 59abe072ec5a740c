"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.columns import column_function
from storepulse.llm.components import connected_components
from storepulse.scratch import Scratch

#: Maps A-Z to a-z and leaves every other byte, so UTF-8 text stays valid.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BITS = 64


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    A bit is set if it is set in over half the shingles' hashes.  A text of
    fewer words than a shingle is one shingle; a text without words gives zero.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0] + [end + 1 for end in ends[:len(words) - shingle_words]]
    digest = xxhash.xxh64_intdigest
    last = ends[shingle_words - 1:] or [len(joined)]
    hashes = np.array([digest(joined[start:end], seed) for start, end in zip(starts, last)],
                      dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 65536):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which every pair of values within the radius agrees on one.

    Each bit gets a non-zero vector of radius + 1 binary digits, and each
    non-zero vector v gives the mask of the bits whose vector has an odd
    overlap with v.  The vectors of at most ``radius`` differing bits don't
    span the space, so some v overlaps evenly with all of them, and its mask
    holds none of the differing bits.
    """
    vectors = range(1, 2 ** (radius + 1))
    return [sum(1 << bit for bit in range(BITS)
                if (v & vectors[bit % len(vectors)]).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _roots(bucket: list[dict], radius: int) -> list[tuple[int, int]]:
    """Link every member of a bucket to one that it can reach within the bucket."""
    values = np.array([member["print"] for member in bucket], dtype=np.int64).view(np.uint64)
    nodes = [member["node"] for member in bucket]
    links, left = [], np.arange(len(values))
    while len(left):
        root, frontier, left = left[0], [left[0]], left[1:]
        while frontier and len(left):
            near = np.bitwise_count(values[left] ^ values[frontier.pop()]) <= radius
            links.extend((nodes[at], nodes[root]) for at in left[near])
            frontier.extend(left[near])
            left = left[~near]
    return links


def _near_links(spark: SparkSession, prints: DataFrame, radius: int, together: int,
                scratch: Scratch) -> DataFrame:
    """Links that connect all distinct fingerprints within the radius of each other."""
    masks = covering_masks(radius)
    keys = prints.select("print", "node", F.explode(F.array(*[
        F.struct(F.lit(table).alias("table"), F.col("print").bitwiseAND(_signed(mask)).alias("key"))
        for table, mask in enumerate(masks)])).alias("at")).select("print", "node", "at.*")
    crowded = scratch.write(keys.groupBy("table", "key").count().filter(F.col("count") > together)
                            .select("table", "key"), "crowded")

    def link(buckets: list) -> list:
        return [_roots(bucket, radius) for bucket in buckets]

    pair = pa.struct([("node", pa.int64()), ("other", pa.int64())])
    in_buckets = (
        keys.join(crowded, ["table", "key"], "left_anti")
        .groupBy("table", "key").agg(F.collect_list(F.struct("print", "node")).alias("bucket"))
        .filter(F.size("bucket") > 1)
        .select(F.explode(column_function(link, pa.list_(pair), "array<struct<node:long,other:long>>")(
            "bucket")).alias("link")).select("link.*"))

    # Two values within the radius meet at a value that is at most half the
    # radius from one and the rest from the other.  Few values lie around each
    # meeting point, so these groups stay small however crowded the bucket is.
    half = radius // 2
    flips = [{"table": table, "flip": _signed(sum(1 << bit for bit in bits)), "close": size <= half}
             for table, mask in enumerate(masks) for size in range(radius - half + 1)
             for bits in combinations([b for b in range(BITS) if not mask >> b & 1], size)]
    # From an Arrow table, because Spark starts more Python workers to read a list of rows.
    flips = spark.createDataFrame(pa.Table.from_pylist(flips, pa.schema(
        {"table": pa.int32(), "flip": pa.int64(), "close": pa.bool_()})))
    meetings = (keys.join(crowded, ["table", "key"]).join(F.broadcast(flips), "table")
                .select("node", "close", F.col("print").bitwiseXOR(F.col("flip")).alias("point")))
    at_points = (meetings.groupBy("point")
                 .agg(F.min(F.when(F.col("close"), F.col("node"))).alias("other"),
                      F.collect_set("node").alias("nodes"))
                 .filter("other is not null and size(nodes) > 1")
                 .select(F.explode("nodes").alias("node"), "other"))
    return in_buckets.unionByName(at_points)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, radius: int = 3, together: int = 2000) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``radius`` bits.

    Returns the id, its fingerprint as a signed 64-bit integer, and
    component_id: the smallest id that can be reached over such links, the
    document's own included.

    Covering locality-sensitive hashing finds the links: fingerprints that
    agree on one of a few bit masks share a bucket, and the masks are built so
    that no pair within the radius is missed.  Exact copies share a
    fingerprint and count once.  Buckets of more than ``together`` different
    fingerprints take another exact way that needs no large group.

    A null or empty text has the fingerprint zero and links like any other.
    Rows without an id are left out.  Rows that repeat an id are one document.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "simhash")
    compute = column_function(
        lambda texts: [fingerprint(text, shingle_words) for text in texts], pa.int64(), "long")
    prints = scratch.write(
        documents.filter(F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("node"), compute(text_column).alias("print")), "prints")
    distinct = scratch.write(prints.groupBy("print").agg(F.min("node").alias("node")), "distinct")
    links = _near_links(spark, distinct, radius, together, scratch)
    components = connected_components(links, scratch)
    scratch.drop("crowded")
    grouped = distinct.join(components, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(grouped, "print").select(
        F.col("node").alias(id_column), F.col("print").alias("fingerprint"), "component_id")
