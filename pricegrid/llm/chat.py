"""Chat transcripts: drop logged snapshots of longer conversations, then render what is left.

Logs often hold a conversation several times, once for each time it was saved. A turn's hash
covers its place, role and text, and a rolling exclusive-or of these hashes identifies each beginning of a
conversation. A conversation goes if its whole hash is the hash of a beginning of a longer
one; of equal ones the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegrid.llm.store import computed

#: Turns hashed, and rendered, together.
BLOCK = 1024
TEMPLATE = "<|im_start|>{role}\n{text}<|im_end|>\n"


def _turns(chats: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The different rows of each conversation; those of one turn number, such as two answers, are numbered by role and text."""
    say = F.struct(F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return (chats.where(F.col(conv_id).isNotNull() & F.col(turn).isNotNull())
            .groupBy(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"))
            .agg(F.sort_array(F.collect_set(say)).alias("said"))
            .select("conv_id", "turn", F.posexplode("said").alias("nth", "say"))
            .withColumn("block", F.floor(F.col("turn") / BLOCK)))


def _beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, n, h1, h2): a 128-bit hash of the first n rows, for every n.

    Long conversations are hashed in blocks: the hash up to a block is added to the hashes inside it.
    """
    hashed = turns.select("conv_id", "block", "turn", "nth", *(F.xxhash64(F.lit(s), "turn", "say.role", "say.text").alias(f"h{s}")
                                                        for s in (1, 2)))
    sums = [F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2"), F.count("*").alias("m")]
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = hashed.groupBy("conv_id", "block").agg(*sums).select(
        "conv_id", "block", F.coalesce(F.bit_xor("b1").over(before), F.lit(0)).alias("b1"),
        F.coalesce(F.bit_xor("b2").over(before), F.lit(0)).alias("b2"), F.coalesce(F.sum("m").over(before), F.lit(0)).alias("m"))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "nth").rowsBetween(Window.unboundedPreceding, 0)
    run = hashed.select("conv_id", "block", F.count("*").over(inside).alias("k"),
                        F.bit_xor("h1").over(inside).alias("r1"), F.bit_xor("h2").over(inside).alias("r2"))
    return run.join(blocks, ["conv_id", "block"]).select(
        "conv_id", (F.col("m") + F.col("k")).alias("n"),
        F.col("r1").bitwiseXOR(F.col("b1")).alias("h1"), F.col("r2").bitwiseXOR(F.col("b2")).alias("h2"))


def maximal(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns) of the conversations that are not the beginning of another one."""
    begun = computed(_beginnings(turns))
    whole = begun.groupBy("conv_id").agg(F.max_by(F.struct("h1", "h2"), "n").alias("h"), F.max("n").alias("n"))
    whole = computed(whole.select("conv_id", "n", "h.*").groupBy("n", "h1", "h2").agg(F.min("conv_id").alias("conv_id")))
    inner = (begun.join(begun.groupBy("conv_id").agg(F.max("n").alias("last")), "conv_id")
             .where("n < last").select("n", "h1", "h2").distinct())
    return whole.join(inner, ["n", "h1", "h2"], "left_anti").select("conv_id", F.col("n").alias("n_turns"))


def render(chats: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           template: str = TEMPLATE) -> DataFrame:
    """(conv_id, part, n_turns, text): every maximal conversation in a chat template.

    A conversation is one row, unless its turn numbers pass ``BLOCK``: then each stretch of that many is a ``part`` of
    its own, and the parts in order are the text. Rows without an id or turn number are left out, a
    missing role or text is empty, repeated rows count once, other columns don't matter. Different rows of one turn number all
    stay, in the order of their roles and texts.
    """
    turns = computed(_turns(chats, conv_id, turn, role, text))
    kept = maximal(turns)
    return (turns.join(kept, "conv_id").groupBy("conv_id", "block", "n_turns")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "nth", "say"))).alias("said"))
            .select("conv_id", F.col("block").alias("part"), "n_turns",
                    F.array_join(F.transform("said", lambda t: _fill(template, t["say"])), "").alias("text")))


def _fill(template: str, say: Column) -> Column:
    """The template with role and text in their places; braces inside the values stay as they are."""
    head, _, rest = template.partition("{role}")
    middle, _, tail = rest.partition("{text}")
    return F.concat(F.lit(head), say["role"], F.lit(middle), say["text"], F.lit(tail))
