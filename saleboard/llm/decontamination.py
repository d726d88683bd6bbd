"""Finding test passages in training texts with a positional inverted index.

The index holds a posting (text, position) for every occurrence of a word that
any test item uses. An item is searched like a phrase: for each of its windows
the rarest words are looked up, their positions are shifted by their place in
the item, and texts where the shifted lists meet are candidates. There the
lists of all the item's words are intersected, and runs of matching positions
that reach the window's length are exact matches. Passages with changed words
are found by proximity: an item's two rarest words stand near each other.

Words are runs of ASCII digits and letters and of any characters beyond ASCII,
with A-Z lower-cased; their positions count from 0. A null text has no words.
An item shorter than the window is matched as a whole. Equal texts share their
postings' key, so the results hold for repeated rows too. Only built-in
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleboard.llm.tables import free_name, read, small, stored, text_key

WINDOW_WORDS = 10
#: Rarest words of each window whose lists are intersected first.
RAREST = 2
#: Words within which an item's two rarest words count as near each other.
NEAR_WORDS = 30
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text. An empty entry may stand first and last."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.split(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower())), BETWEEN_WORDS)


def word_positions(rows: DataFrame, *keep: str | Column) -> DataFrame:
    """One row for each word and its position, with `n_words` of the text. A
    text without words has one row, whose word is empty."""
    split = rows.select(*keep, words_of(F.col("text")).alias("words"))
    opens = (F.element_at("words", 1) == "").cast("int")
    closes = ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
    names = [c for c in split.columns if c != "words"]
    return split.select(*names, (F.size("words") - opens - closes).alias("n_words"), opens.alias("opens"), F.posexplode("words").alias("at", "word")).select(
        *names, "n_words", "word", (F.col("at") - F.col("opens")).alias("position"), (F.col("at") == 0).alias("leads")
    )


def item_words(items: DataFrame) -> DataFrame:
    """(item, item_id, n_words, position, word) of the test items. Repeated
    rows count once."""
    item = F.xxhash64(F.col("item_id").cast("string"), text_key()).alias("item")
    return word_positions(items.select("item_id", "text").distinct(), item, "item_id").where("word != ''").drop("leads")


def build_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (doc_id, key, n_words, position, term, leads) of the words in
    `terms` (word, term), stored in the shared folder. `leads` marks one row of
    every document, whose term may be null."""
    words = word_positions(documents, "doc_id", text_key().alias("key"))
    found = words.join(small(terms), "word", "left").where("leads or term is not null").drop("word")
    return stored(found, "postings")


def rarest_words(items: DataFrame, index: DataFrame, window: int, rarest: int = RAREST) -> DataFrame:
    """The `rarest` words of every window of every item, by their number of
    postings: (item, item_position, term, needed)."""
    counts = index.where("term is not null").groupBy("term").agg(F.count("*").alias("postings"))
    rows = items.join(counts, "term")
    reach = Window.partitionBy("item").orderBy("position").rangeBetween(0, window - 1)
    ranked = F.slice(F.array_sort(F.collect_list(F.struct("postings", "position", "term")).over(reach)), 1, rarest)
    whole = F.count("*").over(reach) == F.least(F.lit(window), "n_words")  # else a word never occurs
    return (
        rows.select("item", F.when(whole, ranked).alias("best"), F.least(F.lit(rarest), "n_words").alias("needed"))
        .select("item", "needed", F.explode("best").alias("best"))
        .select("item", "needed", F.col("best.position").alias("item_position"), F.col("best.term").alias("term"))
        .distinct()
    )


def phrase_matches(items: DataFrame, index: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(key, position, item_id) of every text word inside an occurrence of
    `window` consecutive words of an item."""
    anchors = small(stored(rarest_words(items, index, window), "rarest"))
    lists = index.select("key", "position", "term").join(anchors, "term").select("key", "item", "needed", "item_position", (F.col("position") - F.col("item_position")).alias("shift")).distinct()
    met = lists.groupBy("key", "item", "shift").agg(F.count("*").alias("n"), F.first("needed").alias("needed")).where("n >= needed")
    candidates = stored(met.select("key", "item", "shift"), "candidates")
    searched = index.where("term is not null").select("key", "position", "term").join(small(candidates.select("key").distinct()), "key", "left_semi").distinct()
    wanted = candidates.join(small(items), "item").select("key", "item", "item_id", "n_words", "shift", "term", "position", (F.col("shift") + F.col("position")).alias("there"))
    matched = wanted.join(searched.withColumnRenamed("position", "there"), ["key", "there", "term"])
    line = Window.partitionBy("key", "item", "shift").orderBy("position")
    runs = matched.withColumn("run", F.col("position") - F.row_number().over(line))
    size = F.count("*").over(Window.partitionBy("key", "item", "shift", "run"))
    return runs.withColumn("size", size).where(F.col("size") >= F.least(F.lit(window), "n_words")).select("key", F.col("there").alias("position"), "item_id")


def rarest_pairs(items: DataFrame, index: DataFrame) -> DataFrame:
    """(item, one, two): every item's two rarest words among those that occur."""
    counts = index.where("term is not null").groupBy("term").agg(F.count("*").alias("postings"))
    rows = items.select("item", "term").distinct().join(counts, "term")
    best = rows.groupBy("item").agg(F.slice(F.array_sort(F.collect_list(F.struct("postings", "term"))), 1, 2)["term"].alias("best"))
    return best.where("size(best) = 2").select("item", F.array_min("best").alias("one"), F.array_max("best").alias("two"))


def proximity_matches(items: DataFrame, index: DataFrame, within: int = NEAR_WORDS) -> DataFrame:
    """(key, item_id): texts in which an item's two rarest words stand at most
    `within` words apart, in any order."""
    pairs = stored(rarest_pairs(items, index), "pairs")
    wanted = pairs.select("one", "two").distinct().select("one", "two", F.explode(F.array("one", "two")).alias("term"))
    places = index.select("key", "position", "term").join(small(wanted), "term").distinct()
    # Where two words come closest, no other place of either lies between them.
    line = Window.partitionBy("key", "one", "two").orderBy("position")
    places = places.withColumn("before", F.lag(F.struct("position", "term")).over(line))
    near = places.where((F.col("before.term") != F.col("term")) & (F.col("position") - F.col("before.position") <= within))
    named = pairs.join(items.select("item", "item_id").distinct(), "item").select("one", "two", "item_id").distinct()
    return near.select("key", "one", "two").distinct().join(small(named), ["one", "two"]).select("key", "item_id").distinct()


def search(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """The index of the documents, and the exact matches of the test items."""
    words = item_words(benchmark)
    items = stored(words.withColumn("term", F.xxhash64("word")), "items")
    index = build_index(documents, items.select("word", "term").distinct())
    return index, stored(phrase_matches(items.drop("word"), index, window), "matches")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words lie in passages of ten words
    that a benchmark item also has, and a digest of those items' ids. Items
    whose two rarest words stand near each other in it, as they may in a version
    with changed words, are counted too."""
    benchmark = read(spark, folder, "benchmark")
    index, matches = search(read(spark, folder, "documents").select("doc_id", "text"), benchmark)
    near = proximity_matches(item_words(benchmark).withColumn("term", F.xxhash64("word")).drop("word"), index)
    near = near.where("item_id is not null").groupBy("key").agg(F.count("*").alias("n_near"))
    hits = matches.select("key", "position").distinct().groupBy("key").agg(F.count("*").alias("n_hit"))
    ids = matches.where("item_id is not null").select("key", F.col("item_id").cast("string").alias("item_id")).distinct()
    found = ids.groupBy("key").agg(F.array_sort(F.collect_list("item_id")).alias("ids"))
    digest = F.sha2(F.coalesce(F.array_join("ids", ","), F.lit("")).cast("binary"), 256)
    result = stored(hits.join(found, "key", "left").join(near, "key", "full"), "overlap")
    return (
        index.where("leads")
        .join(small(result), "key", "left")
        .select(
            "doc_id",
            F.col("n_words").cast("long").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.greatest(F.size("ids"), F.lit(0)).cast("long").alias("n_items"),
            digest.alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near_items"),
        )
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no passage of a test item, with all columns."""
    _, matches = search(documents.select("doc_id", "text"), benchmark, window)
    key = free_name(documents, "_key")
    hit = stored(matches.select(F.col("key").alias(key)).distinct(), "hit")
    return documents.join(small(hit), text_key() == F.col(key), "left_anti")
