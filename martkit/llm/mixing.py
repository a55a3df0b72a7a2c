"""Mixing sources to target weights in fixed-length blocks of words.

Each source is read as one stream of words and cut into blocks. A source
gets as many block slots as its target needs. A slot's output shard is
drawn at random, so the number of slots that each source has in a shard is
a multinomial draw, while its total stays on target. A pseudorandom
permutation of the source's blocks tells which block fills a slot, and the
slots are joined with the blocks' documents by block index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.work import BROADCAST_ROWS, ROW, numbered, stored, with_length

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
#: Documents that one task lines up, and slots that one row unfolds into.
GROUP_ROWS = 5_000
#: Rounds of the permutation; each swaps half of the pairs.
SHUFFLE_ROUNDS = 24


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources by code point, NULL last, take the ``weights`` in turn and divide
    ``share`` times all words by weight. No target exceeds ``most`` times its
    source; what is above goes to the others by weight. That is the level at
    which the targets min(cap, level * weight) add up, found from running
    sums over one row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight).withColumn(
        "cap", most * F.col("source_size")
    )
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return sources.withColumn("level", level).select(
        "source", "source_size",
        F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def permuted(index: Column, count: Column, *key: Column) -> Column:
    """``index`` moved by a pseudorandom permutation of 0 to ``count - 1`` that ``key`` selects.

    Each round pairs every index with its mirror image about a random point
    and swaps the pair if a hash of its larger member says so, which is a
    permutation for any ``count``.
    """
    def swap(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(r, *key), count) - x, count)
        return F.when(F.xxhash64(F.greatest(x, mirror), r, *key).bitwiseAND(F.lit(1)) == 1, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap)


def mix(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
        most: float = 2.0, block_words: int = BLOCK_WORDS, group_rows: int = GROUP_ROWS) -> tuple[DataFrame, DataFrame]:
    """Draw the mix of ``docs`` (``doc_id, source, size, content`` and ``__row``; size in words).

    Returns the stored documents with ``source_size`` and ``target``, and the
    spans that the mix takes: ``shard, slot`` (place in the output), ``__row,
    pass, start, words`` (which words of which document; later passes repeat
    a source). The same documents, seed and weights give the same mix, however
    they are dealt over files: ``content``, a hash of the text, tells rows with
    one ``doc_id`` apart. A document without words has no spans; a NULL source
    is a source of its own.
    """
    group = F.pmod(F.xxhash64("doc_id", "content"), F.lit(max(1, docs.count() // group_rows)))
    docs = stored(docs.withColumn("group", group))
    source = F.struct(F.col("source").alias("name"))  # equal to itself when the name is NULL
    sources = stored(source_targets(docs, list(weights), share, most).withColumn("s", source))

    # Where each document starts in its source's stream: groups first, then documents within a group.
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    tagged = docs.filter("size > 0").select(source.alias("s"), "group", "doc_id", "content", ROW, "size")
    groups = tagged.groupBy("s", "group").agg(F.sum("size").alias("n")).select(
        "s", "group", F.coalesce(F.sum("n").over(earlier("s").orderBy("group")), F.lit(0)).alias("base")
    )
    within = F.coalesce(F.sum("size").over(earlier("s", "group").orderBy("doc_id", "content", ROW)), F.lit(0))
    placed = tagged.withColumn("within", within).join(groups, ["s", "group"]).withColumn(
        "first", F.col("base") + F.col("within"))
    block = lambda word: F.floor(word / block_words)
    pieces = placed.select(
        "s", ROW, "first", "size",
        F.explode(F.sequence(block(F.col("first")), block(F.col("first") + F.col("size") - 1))).alias("block"),
    )

    # Whole passes over a source, then a pass over some of its blocks; the last slot ends on target.
    words = F.round("target").cast("long")
    passes = sources.filter("source_size > 0").select(
        "s", "source_size", F.explode(F.sequence(F.lit(0), F.floor(words / F.col("source_size")).cast("int"))).alias("pass"),
        words.alias("all"),
    ).withColumn("take", F.least("source_size", F.col("all") - F.col("pass") * F.col("source_size"))).filter("take > 0")
    slots = F.ceil(F.col("take") / block_words)
    runs = passes.select("*", F.explode(F.sequence(F.lit(0), F.floor((slots - 1) / GROUP_ROWS))).alias("run"))
    index = F.explode(F.sequence(F.col("run") * GROUP_ROWS, F.least(slots, (F.col("run") + 1) * GROUP_ROWS) - 1))
    full = F.floor(F.col("source_size") / block_words)
    shards = max(1, int(sources.agg(F.sum("target")).first()[0] or 0) // (block_words * SHARD_SLOTS))
    key = (F.lit(seed), F.col("s"), F.col("pass"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filled = runs.repartition(tasks, "s", "pass", "run").select("s", "source_size", "pass", "take", index.alias("i")).select(
        "s", "pass",
        F.pmod(F.xxhash64(F.col("i"), *key), F.lit(shards)).alias("shard"),
        F.xxhash64(F.lit("slot"), F.col("i"), *key).alias("slot"),
        # A last, shorter block of the source comes last in each pass.
        F.when(F.col("i") < full, permuted(F.col("i"), full, *key)).otherwise(F.col("i")).alias("block"),
        F.least(F.lit(block_words), F.col("take") - F.col("i") * block_words).alias("length"),
    )
    begin = F.greatest(F.col("first"), F.col("block") * block_words)
    end = F.least(F.col("first") + F.col("size"), F.col("block") * block_words + F.col("length"))
    # Spark takes unfolded rows for few; both sides grow with the corpus, so neither is broadcast.
    spans = filled.join(pieces.hint("merge"), ["s", "block"]).select(
        "shard", "slot", ROW, "pass", (begin - F.col("first")).alias("start"), (end - begin).alias("words")
    ).filter("words > 0")
    return docs.join(sources.drop("source"), source == F.col("s")).drop("s", "group", "content"), spans


def mix_report(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
               **options) -> DataFrame:
    """Per row: ``doc_id, size, source_size, target, taken`` (words the mix takes, repeats counted)."""
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                              word_count(F.col(text)).alias("size"), F.xxhash64(text).alias("content"), F.monotonically_increasing_id().alias(ROW)))
    placed, spans = mix(rows, **options)
    taken = spans.groupBy(ROW).agg(F.sum("words").alias("taken"))
    return placed.join(taken, ROW, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents, in the columns of ``docs``: one row per document and pass.

    A pass that takes a whole document repeats its row; one that takes some
    blocks keeps their words, with single spaces. ``n_chars``, if there,
    follows the text. A document without words has none to give and drops out.
    """
    rows = numbered(docs)
    sizes = rows.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("content"), ROW)
    _, spans = mix(sizes, **options)
    spans = stored(spans)
    parts = stored(spans.groupBy(ROW, "pass").agg(
        F.sum("words").alias("__taken"), F.sort_array(F.collect_list(F.struct("start", "words"))).alias("__spans")).drop("pass"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    cut = F.concat_ws(" ", F.flatten(F.transform(
        "__spans", lambda s: F.slice(F.col("__words"), (s["start"] + 1).cast("int"), s["words"].cast("int")))))
    # Few spans are broadcast, so that the texts stay where they are.
    taken = rows.join(F.broadcast(parts) if spans.count() <= BROADCAST_ROWS else parts, ROW).withColumn("__size", word_count(F.col("text"))).withColumn(
        "__words", F.when(F.col("__taken") < F.col("__size"), words))
    text = F.when(F.col("__taken") < F.col("__size"), cut).otherwise(F.col("text"))
    return with_length(taken.withColumn("text", text), docs)
