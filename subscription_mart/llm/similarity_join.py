"""Groups of similar documents: Jaccard join of word shingles with vertical partitioning.

All shingles have one global order, rare before frequent.  Two sets that
are similar enough share a certain number of the first shingles of that
order.  A set without so many shingles that others have too is similar to
none, and only sets that meet under a leading shingle are compared.  Sets are
cut into fragments by the value of their shingles, the overlap of a pair is
counted in each fragment on its own, and the counts are summed per pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_mart.llm.components import connected_components
from subscription_mart.llm.shingles import mixed, shingle_set
from subscription_mart.llm.text import stored

FRAGMENTS = 8
# Shingle frequencies are added up in this many counters, handled in runs of COUNTER_RUN.
COUNTERS, COUNTER_RUN = 1 << 20, 1 << 14
# Bits of the shortest signature; longer ones have two to four bits for each shingle of a set.
SIGNATURE_BITS = 1024
# Size of the filter that picks the texts whose sets are read; texts it lets through in vain cost time only.
FILTER_BITS = 1 << 24
# Similar sets share at least one in MEETING of their shingles among the leading ones, whose number grows by as many.
MEETING = 16
# Leading shingles travel in long arrays, one for each of 2 ** BUCKET_BITS classes and about PACKED shingles of a task.
# An entry has SHINGLE_BITS more of the shingle, as many bits of the set's key as fit, and whether it is a first one.
BUCKET_BITS, SHINGLE_BITS, PACKED = 12, 26, 1 << 19
KEY_SHIFT = SHINGLE_BITS + 1
# Closest partners with which a set is compared first.
CLOSEST = 4
# Sets compared with each other at once, and pairs of them looked at in one step.
BLOCK, PAIRS = 2048, 1 << 16


def _set_key(found: np.ndarray) -> int:
    """Identity of a shingle set."""
    weights = mixed(np.arange(1, len(found) + 1, dtype=np.uint64))
    return int(mixed(np.array([(found * weights).sum(dtype=np.uint64) + np.uint64(len(found))]))[0].astype(np.int64))


def _signature(found: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles in each of a power of two of classes, more for a larger set.

    Two signatures of one length differ in at most as many bits as the sets in shingles.
    """
    bits = max(SIGNATURE_BITS, 1 << (2 * len(found)).bit_length())
    parity = np.bincount((found >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def _folded(signature: np.ndarray, words: int) -> np.ndarray:
    """The signature that the same set has with ``words`` times 64 classes."""
    return np.bitwise_xor.reduce(signature.reshape(-1, words), axis=0)


def _difference(a: np.ndarray, b: np.ndarray) -> int:
    """Number of bits in which two signatures differ at the length of the shorter one."""
    words = min(len(a), len(b))
    return int(np.bitwise_count((_folded(a, words) ^ _folded(b, words)).view(np.uint64)).sum())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, and the task's shingle counters as rows of their own."""
    counters = np.zeros(COUNTERS, dtype=np.int64)
    id_type = None
    for batch in batches:
        id_type, rows = batch.column("doc_id").type, []
        for text in batch.column("text"):
            found = shingle_set(text.as_py())
            np.add.at(counters, (found & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
            rows.append((len(found), _set_key(found), _signature(found)))
        n, keys, signatures = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "text_key")), pa.array(n, pa.int64()), pa.array(keys, pa.int64()),
             pa.array(signatures, pa.list_(pa.int64())), pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.binary())],
            names=["doc_id", "text_key", "n", "set_key", "signature", "run", "counts"])
    if id_type is not None:
        runs = COUNTERS // COUNTER_RUN
        empty = [pa.nulls(runs, t) for t in (id_type, pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(
            [*empty, pa.array(range(runs), pa.int32()), pa.array([zlib.compress(r.tobytes(), 1) for r in counters.reshape(runs, -1)])],
            names=["doc_id", "text_key", "n", "set_key", "signature", "run", "counts"])


def _shingle_frequencies(counters: DataFrame) -> np.ndarray:
    """Number of documents per shingle counter: the counters of all tasks, added up run by run in a stream."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for run, counts in zip(batch.column("run").to_pylist(), batch.column("counts")):
                totals[run] = totals.get(run, 0) + np.frombuffer(zlib.decompress(counts.as_py()), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int32()),
                                          pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                         names=["run", "counts"])

    total = np.zeros((COUNTERS // COUNTER_RUN, COUNTER_RUN), dtype=np.int64)
    for run, counts in counters.repartition("run").mapInArrow(add, "run int, counts binary").collect():
        total[run] = np.frombuffer(counts, dtype=np.int64)
    return total.ravel()


def _packed(shingles: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
    """(bucket, entries) of leading shingles and what their entries say of their sets."""
    found, owner = np.concatenate(shingles), np.concatenate(owners)
    bucket = (found >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    rest = found << np.uint64(BUCKET_BITS) >> np.uint64(64 - SHINGLE_BITS) << np.uint64(64 - SHINGLE_BITS)
    filled, starts = np.unique(bucket[order], return_index=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(filled.astype(np.int32)),
         pa.ListArray.from_arrays(pa.array(np.append(starts, len(found)).astype(np.int32)), pa.array((rest | owner)[order].view(np.int64)))],
        names=["bucket", "entries"])


def _leading_shingles(texts: DataFrame, frequency: np.ndarray, percent: int) -> DataFrame:
    """(bucket, entries): the shingles by which a set can meet all sets similar to it.

    Similar sets share one of those marked as first, and one in ``MEETING`` of all.
    """
    level = np.log2(np.maximum(frequency / max(frequency.mean(), 1), 1)).round(1).astype(np.float32)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # copies in one task lead once
        parts, owners, size = [], [], 0
        for batch in batches:
            for text in batch.column("text"):
                found = shingle_set(text.as_py())
                key = _set_key(found)
                if not len(found) or key in done:
                    continue
                done.add(key)
                first = len(found) - -(-percent * len(found) // 100) + 1
                count = min(len(found), first - 1 + max(1, len(found) // MEETING))
                order = np.argsort(level[(found & np.uint64(COUNTERS - 1)).astype(np.int64)], kind="stable")
                parts.append(found[order[:count]])
                owners.append((np.arange(count) < first) | np.uint64((key % (1 << 64) >> KEY_SHIFT) << 1))
                size += count
                if size >= PACKED:
                    yield _packed(parts, owners)
                    parts, owners, size = [], [], 0
        if parts:
            yield _packed(parts, owners)

    return texts.select("text").mapInArrow(lead, "bucket int, entries array<long>")


def _meeting_sets(leading: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(shingle, set_key, n, component) of the sets that share enough leading shingles with others.

    Shingles and sets are told apart by some of their bits until then.  Chance
    matches of shingles only add sets to compare.
    """
    entry, same_shingle = F.col("entry"), Window.partitionBy("bucket", "rest")
    several = F.min("short_key").over(same_shingle) != F.max("short_key").over(same_shingle)
    shared = (leading.repartition("bucket").select("bucket", F.explode("entries").alias("entry"))
              .select("bucket", F.shiftrightunsigned(entry, 64 - SHINGLE_BITS).alias("rest"),
                      F.shiftrightunsigned(F.shiftleft(entry, SHINGLE_BITS), KEY_SHIFT).alias("short_key"),
                      (entry.bitwiseAND(F.lit(1)) == 1).alias("first"))
              .withColumn("several", several).where("several")
              .groupBy("bucket", "rest", "short_key").agg(F.max("first").alias("first"))
              .select((F.shiftleft(F.col("bucket").cast("long"), SHINGLE_BITS) + F.col("rest")).alias("shingle"), "short_key", "first"))
    # The smallest similar partner has this share of the set's shingles.
    enough = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / MEETING))
    named = nodes.select("set_key", "n", F.shiftrightunsigned("set_key", KEY_SHIFT).alias("short_key"))
    return (shared.withColumn("meets", F.count("*").over(Window.partitionBy("short_key"))).join(named, "short_key")
            .where(F.col("first") & (F.col("meets") >= enough)).select("shingle", "set_key", "n")
            .withColumn("component", F.col("set_key")))


def _apart(members: DataFrame) -> DataFrame:
    """Without the shingles whose sets are all in one component; the others with the number of their ``sets`` and a ``chosen`` one."""
    same_shingle = Window.partitionBy("shingle")
    chosen = F.struct(F.xxhash64("set_key").alias("order"), F.col("set_key").alias("b"), F.col("n").alias("nb"),
                      F.col("component").alias("other"))
    spread = {"low": F.min("component"), "high": F.max("component"), "chosen": F.min(chosen), "sets": F.count("*")}
    members = members.select("shingle", "set_key", "n", "component").repartition("shingle")
    return stored(members.select("*", *[f.over(same_shingle).alias(c) for c, f in spread.items()])
                  .where("low != high").drop("low", "high"), "undecided-shingles")


def _pairs_with_chosen(members: DataFrame, percent: int) -> DataFrame:
    """(a, b, na, nb): each set with the chosen set of each of its shingles."""
    first, second = F.struct(F.col("set_key").alias("a"), "n"), F.struct(F.col("chosen.b").alias("a"), F.col("chosen.nb").alias("n"))
    return (members.where(F.col("component") != F.col("chosen.other"))
            .where(F.least("n", "chosen.nb") * 100 >= percent * F.greatest("n", "chosen.nb"))
            .select(F.least(first, second).alias("x"), F.greatest(first, second).alias("y")).distinct()
            .select(F.col("x.a").alias("a"), F.col("y.a").alias("b"), F.col("x.n").alias("na"), F.col("y.n").alias("nb")))


def _pairs_in_blocks(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(a, b, na, nb, differ): sets of different components that meet under a shingle and may be similar.

    The sets of a shingle are dealt into blocks of about ``BLOCK``, and each
    pair of blocks is compared inside one task by signatures, so only pairs
    that pass leave it, and no task holds more than two blocks of a shingle.
    """

    @F.pandas_udf("array<long>")
    def shortest(signatures: pd.Series) -> pd.Series:
        return pd.Series([_folded(s, SIGNATURE_BITS // 64) for s in signatures], dtype=object)

    dealt = (members.drop("chosen").withColumn("blocks", F.ceil(F.col("sets") / BLOCK).cast("int"))
             .withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .join(nodes.select("set_key", shortest("signature").alias("signature")), "set_key"))
    place = ["shingle", "low", "high"]

    def compare(rows: pd.DataFrame) -> pa.RecordBatch:
        group = np.cumsum((rows[place] != rows[place].shift()).any(axis=1).to_numpy())
        left = np.searchsorted(group, group, side="right") - np.arange(len(rows)) - 1  # partners further down
        key, n, component, block = (rows[c].to_numpy() for c in ("set_key", "n", "component", "block"))
        across = (rows["low"] != rows["high"]).to_numpy()
        signatures = np.stack(rows["signature"]).view(np.uint64)
        ends, found, at = np.cumsum(left), [], 0
        while at < len(rows):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] - left[at] + PAIRS, side="right")))
            i = np.repeat(np.arange(at, stop), left[at:stop])
            j = i + 1 + np.arange(len(i)) - np.repeat(ends[at:stop] - left[at:stop] - ends[at] + left[at], left[at:stop])
            possible = ((component[i] != component[j]) & (~across[i] | (block[i] != block[j]))
                        & (np.minimum(n[i], n[j]) * 100 >= percent * np.maximum(n[i], n[j])))
            i, j = i[possible], j[possible]
            differ = np.bitwise_count(signatures[i] ^ signatures[j]).sum(axis=1, dtype=np.int64)
            close = differ * (100 + percent) <= (n[i] + n[j]) * (100 - percent)
            found.append((i[close], j[close], differ[close]))
            at = stop
        i, j, differ = (np.concatenate(side) for side in zip(*found))
        i, j = np.where(key[i] < key[j], i, j), np.where(key[i] < key[j], j, i)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (key[i], key[j], n[i], n[j], differ)],
                                          names=["a", "b", "na", "nb", "differ"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = pd.DataFrame()
        for batch in batches:
            rows = pd.concat([waiting, batch.to_pandas()], ignore_index=True)
            last = (rows[place] == rows[place].iloc[-1]).all(axis=1).to_numpy()  # may go on in the next batch
            if not last.all():
                yield compare(rows[~last])
            waiting = rows[last]
        if len(waiting):
            yield compare(waiting)

    return (dealt.select(*place, "block", "set_key", "n", "component", "signature").repartition(*place)
            .sortWithinPartitions(*place).mapInArrow(compared, "a long, b long, na long, nb long, differ long").distinct())


def _marked(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with one bit set for each key; several keys may share a bit."""
    place = F.pmod("key", F.lit(FILTER_BITS)) + 1
    runs = keys.toDF("key").groupBy(F.bitmap_bucket_number(place).alias("run")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    marked = np.zeros((FILTER_BITS >> 15, 1 << 12), dtype=np.uint8)
    for run, bits in runs:
        marked[run - 1] = np.frombuffer(bits, dtype=np.uint8)
    return marked.ravel()


def _fragmented(texts: DataFrame, marked: np.ndarray) -> DataFrame:
    """(set_key, fragment, part): the sets of the marked texts, each cut at fixed points of the shingle order."""
    cuts = np.array([(k << 64) // FRAGMENTS for k in range(1, FRAGMENTS)], dtype=np.uint64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # copies in one task are cut once
        for batch in batches:
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text")):
                place = key % FILTER_BITS
                if not marked[place >> 3] >> (place & 7) & 1 or key in done:
                    continue
                done.add(key)
                found = shingle_set(text.as_py())
                parts = np.split(found.astype(np.int64), np.searchsorted(found, cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_key(found)] * FRAGMENTS, pa.int64()), pa.array(range(FRAGMENTS), pa.int32()),
                     pa.array(parts, pa.list_(pa.int64()))], names=["set_key", "fragment", "part"])

    return texts.select("text_key", "text").mapInArrow(cut, "set_key long, fragment int, part array<long>")


def _closest(pairs: DataFrame) -> DataFrame:
    """For each set, the closest partner in each of ``CLOSEST`` random classes of partners."""
    ways = pairs.select("*", F.explode(F.array("a", "b")).alias("own"))
    partner = F.pmod(F.xxhash64(F.col("a").bitwiseXOR(F.col("b")).bitwiseXOR(F.col("own"))), F.lit(CLOSEST))
    nearest = F.min(F.struct("differ", "a", "b", "na", "nb")).alias("nearest")
    return ways.groupBy("own", partner).agg(nearest).select("nearest.*").distinct()


def _similar(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, na, nb) whose overlap, summed over the fragments, reaches ``percent`` of their union.

    Pairs whose signatures differ in more bits than similar sets may differ
    in shingles are dropped before any set is read.
    """

    @F.pandas_udf("long")
    def differ(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(map(_difference, a, b), dtype="int64")

    def named(found: DataFrame) -> DataFrame:
        return found.select("a").union(found.select("b")).toDF("set_key").distinct()

    pairs = stored(pairs.select("a", "b", "na", "nb"), "candidate-pairs")
    sets = stored(nodes.join(named(pairs), "set_key"), "candidate-sets")
    signatures = sets.select("set_key", "signature")
    possible = stored(
        pairs.join(signatures.toDF("a", "sa"), "a").join(signatures.toDF("b", "sb"), "b")
        .where(differ("sa", "sb") * (100 + percent) <= (F.col("na") + F.col("nb")) * (100 - percent))
        .select("a", "b", "na", "nb"), "possible-pairs")
    compared = sets.join(named(possible), "set_key")
    parts = stored(_fragmented(texts, _marked(compared.select("text_key"))).groupBy("set_key", "fragment")
                   .agg(F.first("part").alias("part")), "shingle-fragments")
    partial = (possible.join(parts.toDF("a", "fragment", "part_a"), "a").join(parts.toDF("b", "fragment", "part_b"), ["b", "fragment"])
               .select("a", "b", "na", "nb", F.size(F.array_intersect("part_a", "part_b")).alias("shared")))
    return (partial.groupBy("a", "b", "na", "nb").agg(F.sum("shared").alias("shared"))
            .where(100 * F.col("shared") >= percent * (F.col("na") + F.col("nb") - F.col("shared"))).select("a", "b"))


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents link when their distinct five-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document's own included.  A
    null text, or one without words, has no shingles, links with nothing and
    is its own component.  Rows with a null id link like all others; their
    component is the smallest id in it, or null if it has none.

    Documents with equal sets are one node, whatever their number.  A node is
    first compared with one chosen member for each leading shingle.  Most
    near copies are connected by then.  Sets that share a leading shingle and
    are still in different components are compared by signature, in blocks;
    those that may be similar are counted exactly, the closest ones first.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    described = stored(texts.mapInArrow(
        _describe, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, text_key long, n long, set_key long, "
                   "signature array<long>, run int, counts binary"), "shingle-sets")
    frequency = _shingle_frequencies(described.where("run is not null").select("run", "counts"))
    described = described.where("run is null")
    nodes = stored(described.groupBy("set_key", "n").agg(F.min(F.struct("text_key", "signature")).alias("one"))
                   .select("set_key", "n", "one.*"), "set-nodes")
    members = _apart(_meeting_sets(_leading_shingles(texts, frequency, percent), nodes, percent))
    links = stored(_similar(_pairs_with_chosen(members, percent), texts, nodes, percent), "similar-sets")
    components = connected_components(links, "a", "b").withColumnRenamed("node", "set_key")
    members = _apart(members.drop("component", "chosen").join(components, "set_key", "left")
                     .withColumn("component", F.coalesce("component", "set_key")))
    near = stored(_pairs_in_blocks(members, nodes, percent), "near-pairs")
    links = stored(links.union(_similar(_closest(near), texts, nodes, percent)), "similar-sets")
    components = connected_components(links, "a", "b").withColumnRenamed("node", "set_key")
    left = near
    for side in ("a", "b"):
        left = left.join(components.toDF(side, f"component_{side}"), side, "left")
    left = left.where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select("a", "b", "na", "nb")
    links = links.union(_similar(left.join(_closest(near), ["a", "b"], "left_anti"), texts, nodes, percent))
    components = connected_components(links, "a", "b").withColumnRenamed("node", "set_key")
    named = described.select("doc_id", "n", "set_key").join(components, "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "component").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))
