"""Near-duplicate documents by MinHash with tensored banding."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partline.llm.links import Steps, components, store
from partline.llm.similar_sets import differences, similar, similar_candidates, unsettled
from partline.llm.text import mix, shingles, slices, words
from partline.session import ship_with_tasks

# Each side has BANDS bands of ROWS minima.  Every pair of a left and a right
# band keys one table: 144 tables of 6 minima from 72 minima, not 864.  A pair
# of documents at similarity 0.8 shares no table with probability 0.0004.
BANDS = 12
ROWS = 3
# Each set's smallest hashes, a fair sample of it, tell whether a pair is worth
# fetching both full sets.
SAMPLE = 128
# Members of a table that are paired directly.  Larger tables go by differences.
PAIRED = 16


def _distinct(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint, band keys and smallest hashes of every document's shingle set."""
    seeds = np.random.Generator(np.random.PCG64(11)).integers(
        0, 1 << 32, (2 * BANDS, ROWS, 2), dtype=np.uint32) | np.uint32(1)
    for batch in batches:
        for part in slices(batch.column(1)):
            hashes, first = shingles(words(part, lower=True), size)
            sets = _distinct(hashes, first)
            n = np.array([len(s) for s in sets], np.int64)
            sums = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets], np.uint64)
            full = n > 0
            keys = np.zeros((len(sets), 2 * BANDS), np.uint64)
            if full.any():
                flat, at = (hashes >> np.uint64(32)).astype(np.uint32), first[:-1][full]
                for band in range(2 * BANDS):
                    key = np.zeros(len(at), np.uint64)
                    for salt, factor in seeds[band]:
                        key = mix(key + np.minimum.reduceat((flat ^ salt) * factor, at))
                    keys[full, band] = key
            flat_keys = pa.array(keys.view(np.int64).ravel())
            least = np.concatenate([s[:SAMPLE] >> np.uint64(33) for s in sets]).astype(np.int32)
            ends = np.concatenate(([0], np.cumsum(np.minimum(n, SAMPLE)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(part.row, len(sets)), pa.array(n),
                pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, len(flat_keys) + 1, 2 * BANDS, dtype=np.int32), flat_keys),
                pa.ListArray.from_arrays(ends, pa.array(least)),
            ], ["doc_id", "n_shingles", "f1", "f2", "bands", "least"])


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            sets = _distinct(*shingles(words(part, lower=True), size))
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(part.row, len(sets)),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64))),
            ], ["node", "shingles"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar sets of word shingles.

    Two documents are linked when their sets of ``shingle_words``-word
    shingles (A-Z lower-cased) have a Jaccard similarity of at least
    ``percent`` in a hundred, confirmed on the full sets.  Returns one row per
    input row: the id, ``n_shingles``, ``component_id`` (smallest id reachable
    over links) and ``kept`` (the row has that id).

    Method.  Equal sets are merged first, so copies cost one member.  Left and
    right bands that no other document has are dropped before the two are
    combined into table keys.  Members of a table are compared with the most
    central one, its hub; those that this leaves in other groups, with the most
    central of them.  Members still in different groups are paired in a small
    table; in a large one they are compared where they share enough of what
    sets them apart from the hub.  So a large group costs few pairs within
    itself.  Texts that merely have phrases in common meet in some table more
    and more often as documents are added, so full sets are fetched only for
    pairs whose samples agree; that misses one link in a million.

    Documents without words (or with null text) have no links.  Rows that
    share an id count as one document.  Rows without an id have no links and a
    null component, and are kept.  Other columns are ignored.
    """
    ship_with_tasks()
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    steps = Steps(docs.sparkSession, "near-duplicates")
    signed = steps.store(docs.mapInArrow(
        lambda batches: _signatures(batches, shingle_words),
        "doc_id long, n_shingles long, f1 long, f2 long, bands array<long>, least array<int>"))
    sets = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("f1", "f2")
            .agg(F.min(F.struct("doc_id", "n_shingles", "bands", "least")).alias("m"))
            .select("f1", "f2", F.col("m.doc_id").alias("node"), F.col("m.n_shingles").alias("n"), "m.bands", "m.least"))
    sets = steps.store(sets)

    band = sets.select("node", F.posexplode("bands").alias("band", "key"))
    shared = band.groupBy("band", "key").agg(F.count("*").alias("holders")).where("holders > 1")
    live = band.join(shared, ["band", "key"])
    one = F.struct("band", "key")
    # The most central member agrees with the most others, band by band.
    sides = steps.store(live.groupBy("node").agg(
        F.sum("holders").alias("weight"),
        F.collect_list(F.when(F.col("band") < BANDS, one)).alias("left"),
        F.collect_list(F.when(F.col("band") >= BANDS, one)).alias("right")))
    tables = (sides.select("node", "weight", F.explode("left").alias("l"), "right")
              .select("node", "weight", "l", F.explode("right").alias("r"))
              .select("node", "weight", F.xxhash64("l.band", "l.key", "r.band", "r.key").alias("bucket")))
    hubs = (tables.groupBy("bucket").agg(F.max(F.struct("weight", "node")).node.alias("hub"), F.count("*").alias("members"))
            .where("members > 1").drop("members"))
    tables = steps.store(tables.join(hubs, "bucket").where("node <> hub"))

    def full(nodes: DataFrame) -> DataFrame:
        return steps.store(docs.join(steps.store(nodes.distinct()), "doc_id").mapInArrow(
            lambda batches: _shingle_sets(batches, shingle_words), "node long, shingles array<long>").distinct())

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = steps.store(_promising(pairs, sets.select("node", "n", "least"), percent))
        return steps.store(similar(pairs, full(pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))), percent))

    links = linked(tables.select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct())
    links = links.union(linked(_second_hubs(_placed(tables, components(links)))))
    apart = steps.store(_in_open_tables(_placed(tables, components(links))))
    links = links.union(linked(_pairs_between_groups(apart.where(f"members <= {PAIRED}"))))
    large = steps.store(unsettled(_one_hub_per_group(apart.where(f"members > {PAIRED}"))))
    sets_of_large = full(large.select(F.explode(F.array("hub", "node")).alias("doc_id")))
    # Members of another table than their new hub's were not compared with it yet.
    near = f"{100 + percent} * size(apart) <= {100 - percent} * (n + hub_n)"
    different = steps.store(differences(large, sets_of_large).withColumn("near", F.expr(f"outside and {near}")))
    far = different.withColumn("outside", F.expr("outside and not near")).drop("near")
    links = links.union(linked(similar_candidates(far, percent, "group_a <> group_b").union(
        different.where("near").select(F.col("hub").alias("a"), F.col("node").alias("b")))))
    groups = components(links)

    named = sets.join(groups, "node", "left").select(
        "f1", "f2", F.coalesce("component", "node").alias("component"))
    found = store(signed.join(named, ["f1", "f2"], "left")
                  .select("doc_id", "n_shingles",
                          F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
                  .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))), "near-duplicates")
    steps.remove()
    return found


def _agreement(percent: int) -> int:
    """How many of SAMPLE members of a union two sets share at least, but for one
    in a million of those with a Jaccard similarity of ``percent`` in a hundred."""
    p, below = percent / 100, 0.0
    for shared in range(SAMPLE):
        below += math.comb(SAMPLE, shared) * p ** shared * (1 - p) ** (SAMPLE - shared)
        if below > 1e-6:
            return shared
    return SAMPLE


def _promising(pairs: DataFrame, samples: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sizes and samples allow for similar sets.
    ``samples`` has an id, the set's size and its smallest hashes."""
    joined = (pairs.join(samples.toDF("a", "na", "la"), "a").join(samples.toDF("b", "nb", "lb"), "b")
              .where(F.least("na", "nb") * 100 >= percent * F.greatest("na", "nb")))
    # The smallest of the union are known from the smallest of both.
    union = F.slice(F.array_sort(F.array_union("la", "lb")), 1, SAMPLE)
    shared = F.size(F.array_intersect(F.array_intersect("la", "lb"), union))
    return joined.where(shared * SAMPLE >= _agreement(percent) * F.size(union)).select("a", "b").distinct()


def _placed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` (hub, node) with the groups of both, and whether these differ."""
    of_hub = groups.toDF("hub", "hub_group")
    return (members.join(groups, "node", "left").join(of_hub, "hub", "left")
            .withColumn("group", F.coalesce("component", "node")).withColumn("hub_group", F.coalesce("hub_group", "hub"))
            .withColumn("outside", F.col("group") != F.col("hub_group")).drop("component"))


def _second_hubs(members: DataFrame) -> DataFrame:
    """Pairs of the members outside their hub's group with the most central of them."""
    outside = members.where("outside").select("bucket", "node", "weight")
    second = outside.groupBy("bucket").agg(F.max(F.struct("weight", "node")).node.alias("a"))
    return outside.join(second, "bucket").where("node <> a").select("a", F.col("node").alias("b")).distinct()


def _in_open_tables(members: DataFrame) -> DataFrame:
    """``members`` of the tables that can hold links yet unknown, with the number
    of ``members`` there.  Two members outside were compared with each other."""
    tables = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.count_if("outside").alias("apart"), F.min("group").alias("low"), F.max("group").alias("high"))
    tables = tables.where("apart > 0 and low <> high and (members > 2 or apart < 2)")
    return members.join(tables.select("bucket", "members"), "bucket")


def _one_hub_per_group(members: DataFrame) -> DataFrame:
    """``members`` (hub, node, group, outside), once for each group of hubs.

    The tables of a large group have many hubs, all much alike, and each member
    is in many tables.  Differences from any of these hubs tell members apart
    equally well, so the one with the most members stands for all.
    """
    hubs = members.groupBy("hub_group", "hub").agg(F.count("*").alias("n"))
    hubs = hubs.groupBy("hub_group").agg(F.max(F.struct("n", "hub")).hub.alias("hub"))
    return (members.select("hub_group", "node", "group", "outside").distinct().join(hubs, "hub_group")
            .where("node <> hub").select("hub", "node", "group", "outside"))


def _pairs_between_groups(members: DataFrame) -> DataFrame:
    """All pairs (a, b) within a table of members in different groups."""
    one = members.select("bucket", "node", "group")
    return (one.toDF("bucket", "a", "group_a").join(one.toDF("bucket", "b", "group_b"), "bucket")
            .where("a < b and group_a <> group_b").select("a", "b").distinct())


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """``docs`` with one document of each group that ``near_duplicates`` finds,
    that of the smallest id; all columns stay.  Of rows that share that id one
    stays.  Rows with a null id all stay."""
    groups = near_duplicates(docs, id_col, text_col, **options).where("doc_id is not null")
    # Stored, as a join with a short list of ids then leaves the texts where they are.
    again = store(groups.where("kept").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias(id_col)), "near-duplicates")
    gone = store(groups.where("not kept").select(F.col("doc_id").alias(id_col)).union(again).distinct(), "near-duplicates")
    first = store(docs.join(again, id_col, "left_semi").dropDuplicates([id_col]), "near-duplicates")
    return docs.join(gone, id_col, "left_anti").unionByName(first).select(docs.columns)
