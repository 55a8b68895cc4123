"""Mix sources to target weights.

Each source lays its documents, shuffled, on a line and gives the words from the
line's start up to its target, starting over once the line is used up. So every
source meets its target to the word, however small it is against the corpus.

A schedule deals the slots of the mix to the sources. The n-th slot is at the n-th point
of the van der Corput sequence: the number n with its bits reversed, as a share of the
whole. It goes to the source whose share of the whole holds that point, so any stretch
of the mix has all sources in proportion. A source cuts what it gives into as many equal
blocks as it has slots, of about BLOCK_WORDS words, and each block fills one slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pegwatch.llm.native import count_matches
from pegwatch.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)  # of the sources by name, repeating
MOST_REPEATS = 3
BLOCK_WORDS = 4096
SLOT_BITS = 48  # points have so many bits, and slots are numbered within 2**48
LINE_PARTS = 4096  # parts of a source's shuffled line that are laid out side by side


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: its weighted share of all words, at most 3 times its own size.

    What a small source cannot give is shared by weight among the others. Takes one row per source.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    place = F.row_number().over(names) - 1
    weighed = sizes.withColumns(
        {"weight": F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")), "most": F.col("source_size") * MOST_REPEATS}
    )
    # Sources reach their limit in the order of limit to weight; what is left then divides among the rest.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    )
    levelled = weighed.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
    rest = F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.col("most") / F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(rest * F.col("weight"))
    before = F.coalesce(F.sum(F.round("target")).over(names.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")
    return levelled.withColumn("target", target).select("source", "source_size", "target", before.alias("before"))


def schedule(targets: DataFrame) -> DataFrame:
    """Deal the slots of the mix to the sources: adds ``point``, the first point in a source's share, and its ``turns``.

    There are a power of two of slots, so their points lie evenly. A source with less than a slot joins in one.
    """
    total = F.greatest(F.sum(F.round("target")).over(Window.partitionBy()), F.lit(1))
    slots = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(total / BLOCK_WORDS, F.lit(1.0)))))
    first, after = (F.ceil(words / total * slots).cast("long") for words in (F.col("before"), F.col("before") + F.round("target")))
    dealt = targets.withColumns({"_first": first, "turns": F.greatest(after - first, F.lit(1)), "_slots": slots.cast("long")})
    return dealt.withColumn("point", F.least("_first", F.col("_slots") - 1)).drop("_first", "_slots")


def slot(word: Column) -> Column:
    """The slot filled by the block that holds a word of what a source gives; needs its ``target``, ``point`` and ``turns``."""
    block = F.least(F.floor(word * F.col("turns") / F.greatest(F.round("target"), F.lit(1))), F.col("turns") - 1)
    return F.conv(F.reverse(F.lpad(F.bin(F.col("point") + block), SLOT_BITS, "0")), 2, 10).cast("long")


def plan_mix(documents: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """One row per document: ``key``, ``source``, ``size`` in words, ``source_size``, ``target``, ``taken``, ``place`` and ``slots``.

    ``taken`` counts the words that the mix takes from the document, repeats included: never over 3 times its size.
    ``place`` is where its first copy starts among all that sources give, NULL if it gives nothing.
    ``slots`` says which slots of the schedule its first, second and third copy start in, as far as they are taken.
    Sources are ordered by name with NULL last, and weigh 1, 2, 3, repeating. Reruns agree. Documents with NULL or
    empty text have size 0 and give nothing; rows that repeat a key are planned as documents of their own.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    order = F.xxhash64(F.col(key), F.lit("mix"))
    sized = documents.select(
        F.col(key).alias("key"), F.col(source).alias("source"), count_matches(F.col(text), WORD).alias("size"), order.alias("order")
    ).withColumn("part", F.pmod("order", F.lit(LINE_PARTS)))
    sized = sized.checkpoint()  # a few numbers per document, so that texts are read once
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = schedule(source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))))

    line = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("offset", F.coalesce(F.sum("part_size").over(line), F.lit(0)))
    offsets = offsets.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    offsets = offsets.select(F.col("source").alias("_source"), F.col("part").alias("_part"), "offset", "source_size", "target", "before", "point", "turns")
    placed = sized.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
    within = Window.partitionBy("source", "part").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("stop", F.col("offset") + F.sum("size").over(within)).withColumn("start", F.col("stop") - F.col("size"))

    # The same document stands on the line again after every source_size words.
    upto = F.round("target").cast("long")
    passes = [F.col("source_size") * n for n in range(MOST_REPEATS)]
    taken = sum((F.greatest(F.least(F.col("stop") + p, upto) - F.col("start") - p, F.lit(0)) for p in passes), F.lit(0))
    slots = F.array_compact(F.array(*[F.when((F.col("size") > 0) & (F.col("start") + p < upto), slot(F.col("start") + p)) for p in passes]))
    return placed.withColumn("taken", taken.cast("long")).select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "taken",
        F.when(F.col("taken") > 0, F.col("before") + F.col("start")).alias("place"), slots.alias("slots"),
    )


def mix_documents(documents: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """The documents of the mix in the order of their slots, repeated as often as it takes them.

    A part of a document counts as the nearest whole. Rows are sorted as a whole, so written files keep the order.
    """
    plan = plan_mix(documents, text, key, source).where("taken > 0").groupBy(F.col(key).alias("_key"), F.col(source).alias("_source"))
    copies = F.round(F.sum("taken") / F.sum("size")).cast("int")
    plan = plan.agg(copies.alias("_copies"), F.min("place").alias("_place"), F.max_by("slots", F.size("slots")).alias("_slots")).where("_copies > 0")
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    same = F.col(f"_row.{key}").eqNullSafe(F.col("_key")) & F.col(f"_row.{source}").eqNullSafe(F.col("_source"))
    mixed = documents.where(F.col(text).rlike(WORD)).select(row.alias("_row")).join(plan, same)
    mixed = mixed.withColumn("_slot", F.explode(F.slice("_slots", F.lit(1), F.col("_copies"))))
    return mixed.orderBy("_slot", "_place").select("_row.*")
