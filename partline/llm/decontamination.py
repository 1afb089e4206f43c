"""Passages of benchmark items in documents, with DataFrame functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partline.llm.links import store

SHINGLE = 5
# Fingerprints of a window's and an item's part are looked up when they differ in
# at most this many of 64 bits.
RADIUS = 5
# Longest part that one fingerprint may cover, in words.
LONGEST_PART = 60


def _words(text: Column) -> Column:
    """Hashes of the lower-cased words of a text."""
    return F.transform(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""), lambda word: F.xxhash64(word))


def _shingles(words: str) -> Column:
    """Hash of every run of SHINGLE words; fewer words make one run."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE),
                       lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(SHINGLE)]))
    return (F.when(F.size(words) >= SHINGLE, runs)
            .when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>")))


def _simhash(words: Column) -> Column:
    """64-bit SimHash of up to LONGEST_PART word hashes.

    Bit ``i`` of every byte is counted in one sum, a counter in each byte.  The
    number added at the end lifts bit 6 of the counters above half the words.
    """
    each_byte = 0x0101010101010101

    def majority(i: int) -> Column:
        total = F.aggregate(words, F.lit(0).cast("long"),
                            lambda s, h: s + F.shiftrightunsigned(h, i).bitwiseAND(F.lit(each_byte)))
        lifted = total + (F.lit(63) - F.floor(F.size(words) / 2)) * F.lit(each_byte)
        return F.shiftleft(F.shiftrightunsigned(lifted, 6).bitwiseAND(F.lit(each_byte)), i)

    return reduce(Column.bitwiseOR, [majority(i) for i in range(8)])


def _fingerprints(texts: DataFrame, key: str, percent: int) -> DataFrame:
    """``key``, ``n_words``, ``part`` and the part's SimHash ``print``.

    A window or item of ``n_words`` is cut at the same places, into more parts
    than edits can reach while ``percent`` in a hundred of the shingles stay the
    same: an edit of one part costs three shingles or more, but for one at
    either end.  Parts that lie beyond the start or end of a document
    (``absent`` words are missing at its start) have no fingerprint.
    """
    lost = F.floor((F.col("n_words") - SHINGLE + 1) * (100 - percent) / (100 + percent))
    wanted = F.greatest(F.floor(lost / 3) + 3, F.floor(F.col("n_words") / LONGEST_PART) + 1)
    count = F.greatest(F.least(wanted, F.floor(F.col("n_words") / 3)), F.lit(1))
    begin, end = [F.floor((F.col("part") + k) * F.col("n_words") / F.col("parts")).cast("int") - F.col("absent") for k in (0, 1)]
    return (texts.withColumn("parts", count).withColumn("part", F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int"))))
            .where((begin >= 0) & (end <= F.size("words")))
            .select(key, "n_words", "part", F.slice("words", F.greatest(begin, F.lit(0)) + 1, end - begin).alias("words"))
            .select(key, "n_words", "part", _simhash(F.col("words")).alias("print")))


def _blocks(prints: DataFrame) -> DataFrame:
    """Every fingerprint cut into one ``block`` more than bits may differ, so
    that two fingerprints within the radius agree in the ``bits`` of one."""
    width = -(-64 // (RADIUS + 1))
    return (prints.withColumn("block", F.explode(F.array(*map(F.lit, range(RADIUS + 1)))))
            .withColumn("bits", F.expr(f"shiftrightunsigned(print, {width} * block)").bitwiseAND(F.lit((1 << width) - 1))))


def _alike(windows: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """``window`` and ``item`` of equal length with a part whose fingerprints lie within the radius."""
    known = _blocks(_fingerprints(items, "item", percent)).withColumnRenamed("print", "item_print")
    return (_blocks(_fingerprints(windows, "window", percent)).join(known, ["n_words", "part", "block", "bits"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("window", "item").distinct())


def _similar(pairs: DataFrame, windows: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose weighted shingles are at least ``percent`` alike, with
    ``item_id`` and ``similarity``."""
    def weighted(texts: DataFrame, key: str, count: str) -> DataFrame:
        return (texts.select(key, F.explode(_shingles("words")).alias("shingle"))
                .groupBy(key, "shingle").agg(F.count("*").alias(count)))

    size = F.greatest(F.size("words") - SHINGLE + 1, F.lit(1))
    asked = windows.join(pairs.select("window").distinct(), "window", "left_semi")
    shared = (pairs.join(weighted(asked, "window", "c1"), "window").join(weighted(items, "item", "c2"), ["item", "shingle"])
              .groupBy("window", "item").agg(F.sum(F.least("c1", "c2")).alias("shared")))
    either = F.col("s1") + F.col("s2") - F.col("shared")
    return (shared.join(asked.select("window", size.alias("s1")), "window")
            .join(items.select("item", "item_id", size.alias("s2")), "item")
            .where(F.col("shared") * 100 >= either * percent)
            .select("window", "item_id", (F.col("shared") / either).alias("similarity")))


def find_leaks(docs: DataFrame, items: DataFrame, percent: int = 80, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a passage like a benchmark item.

    Returns one row for each document and item found in it: ``doc_id``,
    ``item_id``, ``start_word`` (from 0) and ``n_words`` of the best window, and
    its ``similarity``: the weighted Jaccard similarity of both sides' 5-word
    shingles, each weighted by how often it occurs, at least ``percent`` in a
    hundred.  Words are lower-cased runs without white space.

    Method.  A window as long as an item can only resemble it if the two share
    a shingle, so windows are laid where a document shares one with an item, in
    line with it, and at every start between two such places close together,
    where words were inserted or left out.  At either end of a document they hold
    only the words that are there.  Each window has a SimHash for each of several
    parts.  They are looked up among those of all items of its length, over
    blocks of bits that miss none within ``RADIUS``.  A passage that is similar
    enough keeps at least one part as it was, so that its fingerprint is
    equal.  Exact similarities verify the window found and those close to it.
    Equal windows are worked on once.  Only an item whose sentences changed
    places by more than a fifth of its length can be reported with a lower
    similarity than its best window has, or be missed.

    Documents or items without words, or with null text, match nothing.  Rows
    with a null id are reported with it.  Repeated rows give repeated results.
    Further columns of either table are ignored, whatever their names.
    """
    items = (items.select(F.col(item_col).alias("item_id"), _words(F.col(item_text_col)).alias("words")).distinct()
             .where(F.size("words") > 0)
             .select("item_id", "words", F.size("words").alias("n_words"), F.lit(0).alias("absent"),
                     F.xxhash64("item_id", "words").alias("item")))
    items = store(items, "leaks")
    body = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("doc_id"), body.alias("text"), F.xxhash64(body).alias("t1"), F.xxhash64(F.lit(1), body).alias("t2"))

    marks = items.select("n_words", F.posexplode(_shingles("words")).alias("item_at", "shingle")).distinct()
    # An outer explode, as a plain one would first make all shingles to see whether there are any.
    runs = (keyed.select("t1", "t2", _words(F.col("text")).alias("words"))
            .select("t1", "t2", F.posexplode_outer(_shingles("words")).alias("at", "shingle")))
    # Words that can be inserted or left out before a passage is no longer similar.
    reach = F.floor(F.greatest(F.col("n_words") - SHINGLE + 1, F.lit(1)) * (100 - percent) / 100).cast("int")
    start, following = F.col("start"), F.lead("start").over(Window.partitionBy("t1", "t2", "n_words").orderBy("start"))
    last = F.when(F.col("next") - start <= reach, F.col("next") - 1).otherwise(start)
    starts = store(runs.join(marks, "shingle").select("t1", "t2", "n_words", (F.col("at") - F.col("item_at")).alias("start")).distinct()
                   .withColumn("next", following)
                   .select("t1", "t2", "n_words", F.explode(F.sequence(start, last)).alias("start")), "leaks")
    texts = (keyed.join(starts.select("t1", "t2").distinct(), ["t1", "t2"], "left_semi").dropDuplicates(["t1", "t2"])
             .select("t1", "t2", _words(F.col("text")).alias("all_words")))
    absent = F.greatest(-F.col("start"), F.lit(0))
    windows = store(texts.join(starts, ["t1", "t2"])
                    .select("t1", "t2", "n_words", "start", absent.alias("absent"),
                            F.slice("all_words", F.greatest("start", F.lit(0)) + 1, F.col("n_words") - absent).alias("words"))
                    .withColumn("window", F.xxhash64("n_words", "absent", "words")), "leaks")
    contents = store(windows.select("window", "n_words", "absent", "words").dropDuplicates(["window"]), "leaks")

    places = windows.select("t1", "t2", "n_words", "start", "window")
    close = (_alike(contents, items, percent).join(places, "window")
             .select("t1", "t2", "n_words", "item", F.explode(F.sequence(F.col("start") - reach, F.col("start") + reach)).alias("start"))
             .join(places, ["t1", "t2", "n_words", "start"]).select("window", "item").distinct())
    same = _similar(store(close, "leaks"), contents, items, percent)
    best = (windows.select("t1", "t2", "window", F.greatest("start", F.lit(0)).alias("start_word"), F.size("words").alias("length"))
            .join(same, "window").groupBy("t1", "t2", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start_word")).alias("before"), "length")).alias("m"))
            .select("t1", "t2", "item_id", (-F.col("m.before")).alias("start_word"), F.col("m.length").alias("n_words"), "m.similarity"))
    return keyed.select("doc_id", "t1", "t2").join(best, ["t1", "t2"]).drop("t1", "t2")


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those in which ``find_leaks`` finds an item; all columns stay."""
    def key(rows: DataFrame) -> Column:
        return F.xxhash64(F.coalesce(rows[text_col], F.lit("")))

    leaks = find_leaks(docs.select(key(docs).alias("key"), F.col(text_col).alias("text")), items, id_col="key")
    leaks = leaks.select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, key(docs) == leaks["leak"], "left_anti")
