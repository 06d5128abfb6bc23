"""Training conversations from reply trees.

Messages form trees: each names the message it answers. Self-joins that double
the covered distance every round give every message its total score from the
root. The paths that end in an unanswered message are the branches; each tree's
branches are ranked by their total score, and the best become conversations.
Only for these are the messages listed, along the pointers of the same rounds,
so a long conversation takes a few numbers for each message and round.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. Control strings
inside a text (``<|``, ``<s>``, ``</s>``, ``<<SYS>>``, ``[INST]``, ``[/INST]``
and their like) are broken up by a backslash, and a backslash is doubled, so
texts can neither end a turn nor start one, and :func:`unescape` restores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsentry.llm.tables import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# A backslash, or the place after the first character of a control string.
_CONTROL = r"(\\|(?<=<)(?=\||/?s>|</?SYS>)|(?<=\[)(?=/?INST\]))"


def escape(text: Column) -> Column:
    """Break up control strings, reversibly."""
    return F.regexp_replace(text, F.lit(_CONTROL), F.lit(r"\\$1"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"(?s)\\(.)"), F.lit("$1"))


def root_scores(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Total score from the root of every message, and pointers up the trees.

    The scores have tree_id, message_id and score. Table k of the pointers has
    tree_id, message_id and top, the message 2**k steps above. A message whose
    parent is missing counts as a root. Messages that answer each other in a
    ring have no root and no score.
    """
    known = messages.select("tree_id", F.col("message_id").alias("top"), F.lit(True).alias("known"))
    steps = materialize(
        messages.select(
            "tree_id", "message_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
            F.col("parent_id").alias("top"),
        )
        .join(known, ["tree_id", "top"], "left")
        .select("tree_id", "message_id", "score", F.when(F.col("known"), F.col("top")).alias("top")),
        "steps",
    )
    rows, pointers = steps.count(), []
    finished, open_ = steps.where("top is null"), steps.where("top is not null")
    while 1 << len(pointers) <= rows and not open_.isEmpty():
        pointers.append(open_.drop("score"))
        above = finished.unionByName(open_).select(
            "tree_id", F.col("message_id").alias("top"), F.col("score").alias("more"), F.col("top").alias("next")
        )
        longer = materialize(
            open_.join(above, ["tree_id", "top"]).select(
                "tree_id", "message_id", (F.col("score") + F.col("more")).alias("score"), F.col("next").alias("top")
            ),
            "steps",
        )
        finished, open_ = finished.unionByName(longer.where("top is null")), longer.where("top is not null")
    return finished.drop("top"), pointers


def best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The ``per_tree`` branches of each tree with the highest total score.

    One row per message: tree_id, branch, score, message_id, and at, which is 0
    at the end of the branch and one less with each step towards the root.
    """
    answered = messages.where("parent_id is not null").select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "message_id"))
    scores, pointers = root_scores(messages)
    branches = (
        scores.join(answered, ["tree_id", "message_id"], "left_anti")
        .withColumn("branch", rank)
        .where(F.col("branch") <= per_tree)
        .select("tree_id", "branch", "score", "message_id", F.lit(0).cast("long").alias("at"))
    )
    # From the longest steps to the shortest, every message above is reached exactly once.
    for k in reversed(range(len(pointers))):
        here = F.struct("message_id", "at")
        above = F.struct(F.col("top").alias("message_id"), (F.col("at") - (1 << k)).alias("at"))
        branches = branches.join(pointers[k], ["tree_id", "message_id"], "left").select(
            "tree_id", "branch", "score", F.inline(F.when(F.col("top").isNull(), F.array(here)).otherwise(F.array(here, above)))
        )
    return branches


def format_conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """tree_id, branch, score, conversation, and loss_spans, the characters to learn.

    ``messages``: tree_id, message_id (unique in its tree), parent_id, role,
    text, score; other columns are ignored. ``loss_spans`` holds start (from 0)
    and length of every assistant text in ``conversation``. A null role or text
    is empty. An empty table gives no conversation.
    """
    turns = (
        best_branches(messages, per_tree)
        .join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
        .select(
            "tree_id", "branch", "score", "at", F.coalesce("role", F.lit("")).alias("role"),
            escape(F.coalesce("text", F.lit(""))).alias("body"),
        )
        .withColumn("head", F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n")))
        .withColumn("turn", F.concat("head", "body", F.lit(TURN_END)))
    )
    before = Window.partitionBy("tree_id", "branch").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    span = F.struct(
        (F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")).alias("start"),
        F.length("body").alias("length"),
    )
    return (
        turns.withColumn("span", F.when(F.col("role") == "assistant", span))
        .groupBy("tree_id", "branch", "score")
        .agg(F.array_sort(F.collect_list(F.struct("at", "turn", "span"))).alias("turns"))
        .select(
            "tree_id", "branch", "score", F.array_join("turns.turn", "").alias("conversation"),
            F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        )
    )


def read_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""
    pieces = F.split(conversation, r"<\|im_end\|>\n")
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda piece: F.struct(
            F.url_decode(F.substring_index(F.substr(piece, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
            unescape(F.substr(piece, F.locate("\n", piece) + 1)).alias("text"),
        ),
    )


def learned_text(conversation: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped and joined."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substr(conversation, (s["start"] + 1).cast("int"), s["length"]))), ""
    )


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Messages of flat conversations (conv_id, turn, role, text): each row answers the one before.

    Rows are ordered by turn (a null turn first), then by role and text.
    """
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select(
        F.struct("conv_id").alias("tree_id"), number.alias("message_id"), "role", "text", F.lit(0.0).alias("score")
    ).withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))
