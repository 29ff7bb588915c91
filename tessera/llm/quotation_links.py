"""Rebuild conversations from messages that quote each other.

A line that starts with ``>`` signs is quoted text, as deep as it has signs.  Quoted and own
lines are normalised and hashed, each by itself and all of a level together; a quotation leads
to the latest earlier message of the conversation that has it as its own.  The message with
most of what is quoted at the first level is the one replied to.  Where that one is empty or missing, the next level with a known
message takes its place, so that the thread stays whole.  Replies then lead to the root of
their thread, and every message is returned with its place and without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.shared import stored

QUOTE = r"^\s*((?:>\s?)+)"


def quote_level(line: Column) -> Column:
    """Number of ``>`` signs before the text."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 1), r"[^>]", ""))


def passage_hash(line: Column) -> Column:
    """Hash of the line without quote signs, letter case and repeated white space."""
    bare = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE, "")), r"\s+", " "))
    return F.when(bare != "", F.xxhash64(bare))


def own_text(text: Column) -> Column:
    """The lines that are no quotes."""
    lines = F.filter(F.split(text, "\n"), lambda x: quote_level(x) == 0)
    return F.trim(F.array_join(lines, "\n"))


def quotation_links(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``level``, ``original`` (the turn quoted) and ``lines`` (how many)."""
    line = lambda x: F.struct(quote_level(x).alias("level"), passage_hash(x).alias("hash"))
    read = F.filter(F.transform(F.split("text", "\n"), line), lambda x: x["hash"].isNotNull())
    rows = messages.where("conv_id is not null and turn is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), read.alias("read"))

    def whole(level: Column) -> Column:
        """All lines of a level as one passage, which counts as much as its lines together."""
        held = F.transform(F.filter("read", lambda x: x["level"] == level), lambda x: x["hash"])
        return F.struct(level.alias("level"), F.xxhash64(held, F.lit("whole")).alias("hash"), F.size(held).alias("lines"))

    single = F.transform(F.array_distinct("read"), lambda x: F.struct(x["level"].alias("level"), x["hash"].alias("hash"), F.lit(1).alias("lines")))
    levels = F.array_distinct(F.transform("read", lambda x: x["level"]))
    passages = rows.select("conv_id", "turn", F.explode(F.concat(single, F.transform(levels, whole))).alias("p")).select("conv_id", "turn", "p.*")
    earlier = Window.partitionBy("conv_id", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = passages.withColumn("original", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier))
    found = found.where("level > 0 and original is not null")
    return found.groupBy("conv_id", "turn", "level", "original").agg(F.sum("lines").alias("lines"))


def thread_places(parents: DataFrame) -> DataFrame:
    """``root`` and ``depth`` of every message with a parent, by doubling the steps taken.

    A message that has reached the first one of its thread is done; only the others go on.
    """
    columns = ["conv_id", "turn", "root", "depth"]
    steps = stored(parents.select("conv_id", "turn", F.col("parent").alias("root"), F.lit(1).alias("depth")), "threads")
    under_way, done = steps, None
    while True:
        up = steps.select(F.col("conv_id").alias("_conv"), F.col("turn").alias("_turn"), F.col("root").alias("_root"), F.col("depth").alias("_depth"))
        further = under_way.join(up, (F.col("conv_id") == F.col("_conv")) & (F.col("root") == F.col("_turn")), "left")
        further = stored(
            further.select("conv_id", "turn", F.coalesce("_root", "root").alias("root"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
                           F.col("_root").isNotNull().alias("moved")), "threads"
        )
        finished = further.where("not moved").select(*columns)
        done = finished if done is None else done.union(finished)
        under_way = further.where("moved").select(*columns)
        if under_way.isEmpty():
            return done
        steps = done.union(under_way)


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Every message with the one it replies to, its thread and its own text.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; a turn's number grows with time.
    Returns these and ``parent`` (turn replied to, or the nearest known one before it), ``root`` (first turn of the thread) and
    ``depth`` (replies from there); ordered by root, depth and turn, messages follow what
    they answer.  A message that quotes nothing known starts a thread.  Rows without a
    conversation or turn have no links and null root; null texts stay null.
    """
    nearest = F.max(F.struct(-F.col("level"), "lines", "original"))["original"]
    parents = quotation_links(messages).groupBy("conv_id", "turn").agg(nearest.alias("parent"))
    parents = stored(parents, "parents")
    places = thread_places(parents).join(parents, ["conv_id", "turn"])
    places = places.select(F.col("conv_id").alias("_conv"), F.col("turn").alias("_turn"), "root", "depth", "parent")
    own = messages.select("conv_id", "turn", "role", own_text(F.col("text")).alias("text"))
    placed = own.join(places, (F.col("conv_id") == F.col("_conv")) & (F.col("turn") == F.col("_turn")), "left")
    root = F.when(F.col("conv_id").isNotNull(), F.coalesce("root", "turn"))
    return placed.select("conv_id", root.alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"), "turn", "parent", "role", "text")
