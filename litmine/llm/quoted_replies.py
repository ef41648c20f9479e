"""Builds conversations in reply order from messages that quote each other.

Lines that start with ``>`` are quotations; each further ``>`` is a level deeper. A quoted line
is normalised and hashed, and the hash is looked up among the lines that other messages of the
conversation wrote themselves. The message that wrote most of the lines which a message quotes
on the first level is the one it answers; a line that several messages wrote counts for each of
them. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmine.session import materialize

_MARKS = r"^(?:\s{0,3}>)+"


def _lines(text: Column) -> Column:
    """Each line with its quote level and what it says."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, _MARKS + r"\s?", "").alias("said")))


def _hash(said: Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(said), r"\s+", " ")))


def link_replies(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """All messages with their own words only, in the order of the replies.

    Returns conversation, ``thread`` (the turn that began it), ``depth`` (replies since then),
    turn, ``reply_to`` (the turn answered, or null), ``quote_levels`` (deepest level quoted), role
    and text (without quoted lines), sorted by the first four. A message answers only earlier
    turns; of equally good ones, the latest. Repeated rows stay, messages with a null turn begin
    threads of their own, and a message of nothing but quotations keeps an empty text.
    """
    parsed = messages.select(
        F.col(conversation).alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"),
        _lines(F.col(text)).alias("lines"))
    lines = (parsed.where("turn is not null").select("conv", "turn", F.explode("lines").alias("line"))
             .where(F.trim("line.said") != "")
             .select("conv", "turn", "line.level", _hash(F.col("line.said")).alias("hash")))
    threads = _threads(materialize(_answered(lines)))
    own = F.filter("lines", lambda line: line["level"] == 0)
    return (parsed.join(threads, ["conv", "turn"], "left")
            .select(F.col("conv").alias(conversation), F.coalesce("thread", "turn").alias("thread"),
                    F.coalesce("depth", F.lit(0)).alias("depth"), F.col("turn").alias(turn), "reply_to",
                    F.array_max(F.transform("lines", lambda line: line["level"])).alias("quote_levels"),
                    F.col("role").alias(role),
                    F.trim(F.array_join(F.transform(own, lambda line: line["said"]), "\n")).alias(text))
            .orderBy(conversation, "thread", "depth", turn))


def _answered(lines: DataFrame) -> DataFrame:
    """(conv, turn, reply_to): the earlier turn that wrote most of the lines that a turn quotes.

    Each quoted line is first credited to its latest earlier writer. If one turn gets them all,
    it is the answer. Otherwise a better one must have one of the quoted lines with the fewest
    writers, so only those lines' writers are compared, on all quoted lines.
    """
    before = Window.partitionBy("conv", "hash").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    said = materialize(
        lines.where("level < 2").groupBy("conv", "hash", "turn")
        .agg(F.bool_or(F.col("level") == 0).alias("wrote"), F.bool_or(F.col("level") == 1).alias("quoted"))
        .withColumn("latest", F.max(F.when(F.col("wrote"), F.col("turn"))).over(before))
        .withColumn("writers", F.count(F.when(F.col("wrote"), 1)).over(before)))
    quotes = said.where("quoted and writers > 0").select("conv", "turn", "hash", "latest", "writers")
    first = materialize(quotes.groupBy("conv", "turn", "latest").agg(F.count("*").alias("lines")).groupBy("conv", "turn")
                        .agg(F.max(F.struct("lines", "latest")).alias("best"), F.sum("lines").alias("all")))
    clear = first.where("best.lines = all").select("conv", "turn", F.col("best.latest").alias("reply_to"))

    rarest = Window.partitionBy("conv", "turn").orderBy("writers", "hash")
    unclear = quotes.join(first.where("best.lines < all"), ["conv", "turn"]).withColumn("place", F.row_number().over(rarest))
    written = said.where("wrote").select("conv", "hash", F.col("turn").alias("writer"))
    possible = (unclear.where("place <= all - best.lines + 1").join(written, ["conv", "hash"]).where("writer < turn")
                .select("conv", "turn", "writer").distinct())
    compared = (possible.join(unclear.select("conv", "turn", "hash"), ["conv", "turn"])
                .join(written, ["conv", "writer", "hash"])
                .groupBy("conv", "turn", "writer").agg(F.count("*").alias("lines"))
                .groupBy("conv", "turn").agg(F.max(F.struct("lines", "writer"))["writer"].alias("reply_to")))
    return clear.unionByName(compared)


def _threads(answered: DataFrame) -> DataFrame:
    """The first message of each reply's thread and the replies between them.

    Every round doubles the distance over which a message looks back, so a chain of n replies
    takes about log2(n) rounds. Messages that have reached the start of their thread are done
    and only looked up, so long threads alone take part in the later rounds.
    """
    done = None
    active = answered.select("conv", "turn", "reply_to", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"),
                             F.lit(False).alias("ended"))
    while True:
        known = active if done is None else active.unionByName(done)
        further = known.select("conv", F.col("turn").alias("thread"), F.col("thread").alias("earlier"),
                               F.col("depth").alias("more"), F.col("ended").alias("reached"))
        moved = materialize(active.join(further, ["conv", "thread"], "left").select(
            "conv", "turn", "reply_to", F.coalesce("earlier", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("reached", F.lit(True)).alias("ended")))
        ended, active = moved.where("ended"), moved.where("not ended")
        done = ended if done is None else done.unionByName(ended)
        if active.isEmpty():
            return done.drop("ended")
