"""Near-duplicate lines across documents: an exact set-similarity join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partline.llm.links import Steps, store, unused_name
from partline.llm.similar_sets import differences, similar, similar_candidates, unsettled
from partline.llm.text import Slice, Words, mix, shingles, slices, words
from partline.session import ship_with_tasks

# Tokens are counted in this many slots by hash.  That bounds what is sent to
# every task; tokens that share a slot only seem more frequent than they are,
# which changes the order of the join, not its result.  So do tokens that a line
# repeats.
COUNTERS = 1 << 18
# Neighbouring counters that travel in one row.
TOGETHER = 16


def _spare(n: np.ndarray, percent: int) -> np.ndarray:
    """Rare tokens that a set of ``n`` shares at least with any larger set that
    is similar to it."""
    return np.minimum(2 + n // 16, -(-n * percent // 100))


def _lines(part: Slice) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a slice by line, not by text, with each line's text and number."""
    breaks = np.flatnonzero(part.data == 10) + 1
    starts = np.union1d(breaks, part.offsets[:-1])
    starts = starts[starts < len(part.data)]
    owner = np.searchsorted(part.offsets, starts, side="right") - 1
    number = np.arange(len(starts)) - np.searchsorted(starts, part.offsets[:-1])[owner]
    found = words(part, lower=True)
    first = np.searchsorted(found.starts, np.append(starts, len(part.data)))
    return found._replace(first=first), owner, number


def _tokens(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct tokens of every line, grouped by line, and each one's line."""
    hashes, first = shingles(found, size)
    line = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.argsort(hashes)
    # Few lines fit in 16 bits, which sort in linear time.
    order = order[np.argsort(line[order].astype(np.min_scalar_type(len(first))), kind="stable")]
    hashes, line = hashes[order], line[order]
    new = np.ones(len(line), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])
    return hashes[new], line[new]


def _count(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for part in slices(batch.column(1)):
            hashes, _ = shingles(_lines(part)[0], size)
            counts += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    rows = counts.reshape(-1, TOGETHER)
    slot = np.flatnonzero(rows.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), *map(pa.array, rows[slot].T.copy())],
                                     ["slot", *(f"n{i}" for i in range(TOGETHER))])


def _prefixes(batches: Iterator[pa.RecordBatch], size: int, percent: int, ranks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every line with a word: its set's hash and size, and its rarest tokens.
    ``free`` of these it can do without: similar lines share more than that.
    ``ranks`` orders the counters from rare to frequent."""
    for batch in batches:
        for part in slices(batch.column(1)):
            found, owner, number = _lines(part)
            hashes, line = _tokens(found, size)
            full, first, n = np.unique(line, return_index=True, return_counts=True)
            if not len(full):
                continue
            key = np.add.reduceat(mix(hashes), first)
            order = np.argsort(line * COUNTERS + ranks[(hashes % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")
            least = -(-n * percent // 100)  # overlap with any similar set, and that set's size
            taken = n - least + _spare(n, percent)
            place = np.arange(len(line)) - np.repeat(first, n)
            rare = hashes[order][place < np.repeat(taken, n)]
            ends = np.concatenate(([0], np.cumsum(taken))).astype(np.int32)
            at = pa.array(owner[full] + part.row)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(at), batch.column(2).take(at), pa.array(number[full].astype(np.int32)),
                pa.array(key.view(np.int64)), pa.array(n.astype(np.int32)),
                pa.array((_spare(least, percent) - 1).astype(np.int32)),
                pa.ListArray.from_arrays(ends, pa.array(rare.view(np.int64)))],
                ["row_key", "doc_id", "line", "line_set", "n", "free", "rare"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Token sets of the lines that each text's list of (line, place) names."""
    for batch in batches:
        for part in slices(batch.column(0)):
            found, owner, _ = _lines(part)
            hashes, line = _tokens(found, size)
            lists = batch.column(1).slice(part.row, len(part.offsets) - 1)
            named = lists.flatten()
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            at = np.searchsorted(owner, text) + named.field("line").to_numpy()
            order, n = np.argsort(at), np.bincount(line, minlength=len(owner))
            chosen = np.zeros(len(owner), bool)
            chosen[at] = True
            ends = np.concatenate(([0], np.cumsum(n[at[order]]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                named.field("place").take(pa.array(order)),
                pa.ListArray.from_arrays(ends, pa.array(hashes[chosen[line]].view(np.int64)))], ["place", "tokens"])


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the lines that resemble an earlier line.

    A line's tokens are its runs of ``shingle_words`` words, A-Z lower-cased; a
    shorter line is one token.  A line goes if an earlier one, by document id
    and then by place in the text, has a token set with a Jaccard similarity of
    at least ``percent`` in a hundred, whether or not that one stays.  Lines
    without words stay.  All rows and columns are returned, ``text`` with the
    lines left and an added ``lines_removed``, which replaces a column of that
    name.  Ids are whole numbers.

    Method.  Lines with equal sets are one member of the join.  Similar sets
    share several of their rarest tokens, so only those are joined, and only
    lines that hold several which others hold too; of these each leaves out the
    most frequent.  Lines with a chance phrase in common thus never meet, nor do
    those of too different sizes.  A line is first compared
    with the earliest holder of each of its rare tokens, the hub, then with the
    earlier line nearest to that.  Only lines left without a match are compared
    with others, where both differ from the hub in enough of the same tokens.
    So thousands of variants of one line do not make all their pairs.  Every
    match is verified on full sets.

    A null text stays null.  Rows equal in id and text count as one document
    and lose the same lines; null ids come first.
    """
    ship_with_tasks()
    spark = docs.sparkSession
    tokens, held, steps = (Steps(spark, purpose) for purpose in ("line_tokens", "held_tokens", "lines"))
    body = F.coalesce(F.col(text_col), F.lit(""))
    key, lost = unused_name(docs, "_row_key"), unused_name(docs, "_gone")
    keyed = docs.withColumn(key, F.xxhash64(F.col(id_col), body))
    texts = keyed.select(F.col(key).alias("row_key"), body.alias("text"), F.col(id_col).cast("long").alias("doc_id"))

    each = [f"n{i}" for i in range(TOGETHER)]
    counted = (texts.mapInArrow(lambda b: _count(b, shingle_words), "slot int, " + ", ".join(f"{n} long" for n in each))
               .groupBy("slot").agg(*[F.sum(n).alias(n) for n in each]).toPandas())
    counts = np.zeros((COUNTERS // TOGETHER, TOGETHER), np.int64)
    counts[counted["slot"]] = counted[each]
    shared = spark.sparkContext.broadcast(np.argsort(np.argsort(counts.ravel(), kind="stable")))
    found = tokens.store(texts.mapInArrow(
        lambda b: _prefixes(b, shingle_words, percent, shared.value),
        "row_key long, doc_id long, line int, line_set long, n int, free int, rare array<long>"))
    lines = steps.store(found.select("row_key", "line", "line_set"))

    # One member for each set, its first line.
    members = held.store(
        found.groupBy("line_set").agg(F.min(F.struct("doc_id", "row_key", "line", "n", "free", "rare")).alias("m"))
        .select("line_set", "m.*"))
    tokens.remove()
    rare = members.select("line_set", "n", "free", F.explode("rare").alias("token"))
    rare = held.store(rare.withColumn("holders", F.count("*").over(Window.partitionBy("token"))).where("holders > 1"))
    # Similar lines share more rare tokens than are free, so each can leave out its most frequent ones.
    frequent = Window.partitionBy("line_set").orderBy(F.desc("holders"), F.desc("token"))
    rare = rare.withColumn("at", F.row_number().over(frequent)).where("at > free")
    # Similar lines are in one class of sizes or in two that touch.
    level = F.floor(F.log("n") / F.log(F.lit(101.0 / percent)))
    posted = held.store(rare.select("line_set", "token", level.alias("level")).select(
        "line_set", F.explode(F.array(F.xxhash64("token", "level"), F.xxhash64("token", F.col("level") + 1))).alias("key")))
    # ``place`` grows with the first line that has the set.
    placed = steps.store(members.select("line_set", "doc_id", "row_key", "line").join(posted, "line_set", "left_semi")
                         .orderBy("doc_id", "row_key", "line").withColumn("place", F.monotonically_increasing_id()))
    posted = held.store(posted.join(placed.select("line_set", "place"), "line_set").select("place", "key"))
    groups = posted.groupBy("key").agg(F.min("place").alias("hub"), F.max("place").alias("latest")).where("hub < latest")
    under = steps.store(posted.join(groups, "key").where("place > hub").select("hub", F.col("place").alias("node"))
                  .distinct())
    members = steps.store(members.select("row_key", "line", "line_set"))
    held.remove()
    pairs = under.select(F.col("node").alias("a"), F.col("hub").alias("b"))
    wanted = under.select(F.explode(F.array("hub", "node")).alias("place")).distinct().join(placed.select("place", "row_key", "line"), "place")
    named = wanted.groupBy("row_key").agg(F.collect_list(F.struct("line", "place")).alias("named"))
    rows = texts.select("row_key", "text").join(named, "row_key").dropDuplicates(["row_key"]).select("text", "named")
    sets = steps.store(rows.mapInArrow(lambda b: _sets(b, shingle_words), "place long, tokens array<long>"))
    matched = steps.store(similar(pairs, sets, percent).select("a").distinct())

    apart = steps.store(differences(unsettled(_without_match(under, matched)), sets))
    matched = steps.store(matched.union(similar(_nearest_earlier(apart), sets, percent).select("a")).distinct())
    pairs = steps.store(similar_candidates(_without_match(apart, matched), percent, "node_a > node_b"))
    matched = matched.union(similar(pairs, sets, percent).select("a")).distinct()

    matched = placed.join(matched, placed.place == F.col("a")).select("line_set", F.lit(True).alias("gone"))
    first = members.join(matched, "line_set", "left").select(
        "line_set", F.col("row_key").alias("first_row"), F.col("line").alias("first_line"), "gone")
    gone = (lines.select("row_key", "line", "line_set").join(first, "line_set")
            .where("gone or row_key <> first_row or line <> first_line")
            .groupBy("row_key").agg(F.collect_set("line").alias(lost)).withColumnRenamed("row_key", key))
    gone = store(gone, "lines")
    steps.remove()
    kept = _lines_between(F.split(text_col, "\n"), F.array_sort(lost))
    return (keyed.join(gone, key, "left")
            .withColumn(text_col, F.when(F.col(lost).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
            .withColumn("lines_removed", F.coalesce(F.size(lost), F.lit(0)))
            .drop(key, lost))


def _lines_between(lines: Column, gone: Column) -> Column:
    """``lines`` but for the numbers in ``gone``, which ascends: the slices
    between neighbours, so the work grows with the lines alone."""
    def slices_of(text: Column) -> Column:
        ends = F.concat(text["gone"], F.array(F.size(text["lines"])))
        after = F.concat(F.array(F.lit(0)), F.transform(text["gone"], lambda i: i + 1))
        return F.flatten(F.transform(F.arrays_zip(after.alias("a"), ends.alias("b")),
                                     lambda r: F.slice(text["lines"], r["a"] + 1, r["b"] - r["a"])))

    # A single element holds both lists, so the text is split once and not for every slice.
    return F.transform(F.array(F.struct(lines.alias("lines"), gone.alias("gone"))), slices_of)[0]


def _without_match(members: DataFrame, matched: DataFrame) -> DataFrame:
    """``members``, those without a match marked ``outside``."""
    found = matched.select(F.col("a").alias("node"), F.lit(False).alias("without"))
    return (members.drop("outside").join(found, "node", "left")
            .withColumn("outside", F.coalesce("without", F.lit(True))).drop("without"))


def _nearest_earlier(apart: DataFrame) -> DataFrame:
    """Each line without a match (a) beside the line before it (b) that differs
    least from their hub."""
    near = apart.select("hub", "node", "outside", F.size("apart").alias("d"))
    # Only lines nearer than all before them can be nearest: few in each hub.
    nearer = Window.partitionBy("hub").orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    steps = (near.groupBy("hub", "d").agg(F.min("node").alias("b")).withColumn("before", F.min("b").over(nearer))
             .where("before is null or b < before").select("hub", "b", F.col("d").alias("db")))
    return (near.where("outside").join(steps, "hub").where("b < node").groupBy("hub", F.col("node").alias("a"))
            .agg(F.min_by("b", "db").alias("b")).select("a", "b").distinct())
