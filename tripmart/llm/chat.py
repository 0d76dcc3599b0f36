"""Reply trees as chat training text.

Messages reply to messages. Iterative self-joins follow the replies, doubling their reach each
time: first up, which gives every message its depth and the summed score of its branch, then
from the chosen leaves, which lists each branch's messages. Branches are ranked by mean score;
every chosen branch becomes one text in which markers set off roles and turns.

Markers and other templates' control strings inside a text are broken by a backslash, and
backslashes are doubled, so a text can neither end its turn nor open another one, and the
original can be read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import saved

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: What no text may contain unbroken; "<|" stands for every marker of its form.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TRAINED_ROLE = "assistant"


def escape(text: F.Column) -> F.Column:
    """Text without control strings; ``unescape`` restores it."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
    return text


def unescape(text: F.Column) -> F.Column:
    for control in reversed(CONTROL_STRINGS):
        text = F.replace(text, F.lit(control[0] + "\\" + control[1:]), F.lit(control))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def branch_messages(spark: SparkSession, messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """(tree_id, branch, depth, role, text) of the ``branches`` best branches of each tree, all if None.

    ``messages`` has tree_id, message_id, parent_id (null at a root), role, text and score. A
    branch runs from a root to a leaf and counts by its mean score (null: 0); ties go to the
    smaller leaf. Messages whose parent is missing count as roots. Replies that run in a circle, and
    those to them, reach no root and are in no branch. Of several messages with one id, one is kept.
    """
    key = ["tree_id", "message_id"]
    by_id = messages.groupBy(*key).agg(F.count("*").alias("same_id"))
    sizes = by_id.groupBy("tree_id").agg(F.count("*").alias("size"), F.max("same_id").alias("same_id")).agg(F.max("size"), F.max("same_id")).first()
    longest = sizes[0] or 0
    if (sizes[1] or 0) > 1:
        fields = ["parent_id", "role", "text", "score"]
        messages = saved(spark, messages.groupBy(*key).agg(F.min(F.struct(*fields)).alias("kept")).select(*key, "kept.*"), "single-messages")
    start = messages.select(*key, "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = start.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(1).alias("up"))
    reach = start.join(known, ["tree_id", "parent_id"], "left")
    up = F.when(F.col("up") == 1, F.col("parent_id"))
    reaches = [saved(spark, reach.select(*key, up.alias("ancestor"), F.lit(1).cast("long").alias("depth"), "score"), "reply-reach")]
    # Each step doubles the reach; no branch is longer than its tree has messages.
    while 1 << (len(reaches) - 1) < longest and not reaches[-1].where("ancestor is not null").isEmpty():
        near = reaches[-1]
        far = near.select("tree_id", F.col("message_id").alias("ancestor"), F.col("ancestor").alias("next"), F.col("depth").alias("more"), F.col("score").alias("extra"))
        further = near.join(far, ["tree_id", "ancestor"], "left")
        total = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
        reaches.append(saved(spark, further.select(*key, F.col("next").alias("ancestor"), total("depth", "more"), total("score", "extra")), "reply-reach"))

    parents = reaches[0].select("tree_id", F.col("ancestor").alias("message_id")).where("message_id is not null").distinct()
    leaves = reaches[-1].where("ancestor is null").join(parents, key, "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("score") / F.col("depth")), "message_id")
    path = leaves.withColumn("branch", F.row_number().over(best))
    path = path.where(F.col("branch") <= branches) if branches else path
    path = path.select(*key, "branch")
    for reach in reversed(reaches[:-1]):
        onward = reach.where("ancestor is not null").select(*key, "ancestor")
        path = path.unionByName(path.join(onward, key).select("tree_id", F.col("ancestor").alias("message_id"), "branch"))
        path = saved(spark, path, "reply-path")
    return path.join(reaches[-1].select(*key, "depth"), key).join(messages.select(*key, "role", "text"), key).select("tree_id", "branch", "depth", "role", "text")


def format_branches(branches: DataFrame) -> DataFrame:
    """(tree_id, branch, formatted, loss_spans): one text per branch and the spans to train on.

    Spans are (start, length) in code points, one for the text of each assistant turn. Null
    roles and texts count as empty.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    turns = branches.select("tree_id", "branch", "depth", F.concat(F.lit(TURN), role, F.lit(SAYS)).alias("head"), text.alias("body"), (F.coalesce("role", F.lit("")) == TRAINED_ROLE).alias("trained"))
    before = Window.partitionBy("tree_id", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("head") + F.length("body") + len(END)).over(before) - len(END)
    span = F.when(F.col("trained"), F.struct((end - F.length("body")).alias("start"), F.length("body").cast("long").alias("length")))
    turns = turns.select("tree_id", "branch", "depth", F.concat("head", "body", F.lit(END)).alias("turn"), span.alias("span"))
    joined = turns.groupBy("tree_id", "branch").agg(F.sort_array(F.collect_list(F.struct("depth", "turn", "span"))).alias("turns"))
    return joined.select("tree_id", "branch", F.array_join("turns.turn", "").alias("formatted"), F.array_compact("turns.span").alias("loss_spans"))


def read_turns(formatted: F.Column) -> F.Column:
    """The turns (role, text) that a formatted text holds."""
    turns = F.filter(F.split(formatted, rf"\Q{END}\E", -1), lambda t: t != "")
    part = lambda t, n: unescape(F.element_at(F.split(t, rf"\Q{SAYS}\E", -1), n))
    return F.transform(turns, lambda t: F.struct(part(F.substring(t, F.lit(len(TURN) + 1), F.length(t)), 1).alias("role"), part(t, 2).alias("text")))


def as_reply_chain(turns: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as messages that each reply to the one before.

    Order is by turn, nulls first, then role and text, so repeated turns keep a fixed order.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = turns.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"), "role", "text")
    return place.withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn("score", F.lit(0.0))


def formatted_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Every conversation formatted, and what reads back from the formatted text.

    Rows without conv_id belong to one conversation without id.
    """
    none = F.lit(-(1 << 63))
    chain = saved(spark, as_reply_chain(turns.withColumn("conv_id", F.coalesce(F.col("conv_id").cast("long"), none))), "reply-chains")
    texts = format_branches(branch_messages(spark, chain))
    trained = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = texts.withColumn("turns", read_turns(F.col("formatted"))).withColumn("trained", F.array_join(trained, ""))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.nullif("tree_id", none).alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
