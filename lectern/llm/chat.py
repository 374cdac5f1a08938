"""Chat formatting of reply trees.

Messages that answer each other form trees. Self-joins over jumps of doubling
length list the messages from each leaf up to its root, so a thread of n replies
takes about log2(n) joins. Paths are ranked by the mean score of their messages, and
each chosen one is written as one conversation: every turn between marks, with a
mask of the spans that count for the training loss. Marks inside messages are
escaped, and reading a conversation back gives the messages unchanged. Everything is
DataFrame work."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.config import checkpoint_root
from lectern.llm.common import stored

START, STOP = "<|im_start|>", "<|im_end|>"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without ``<|``: one more backslash after each ``<`` that would begin a
    mark, or that an escaped mark begins with."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def reply_paths(messages: DataFrame) -> DataFrame:
    """leaf, node, height for every message on the way from a leaf (height 0) to its
    root. ``messages`` has node (a unique id) and parent (null or unknown for a root).
    A path that runs into a loop of replies ends before its first repeated message; a
    loop that nothing else answers has no leaf and no path."""
    checkpoint_root(messages.sparkSession)
    jump = (messages.select("node", "parent")
            .join(messages.select(F.col("node").alias("parent")), "parent", "left_semi")
            .select("node", F.col("parent").alias("up")).checkpoint(eager=True))
    total = messages.count()
    paths = (messages.select("node").join(jump.select(F.col("up").alias("node")), "node", "left_anti")
             .select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height"))
             .checkpoint(eager=True))
    step, left, looped = 1, jump.count(), False
    while step < total and left:                    # no path is longer than all messages
        above = paths.join(jump, "node").select("leaf", F.col("up").alias("node"),
                                                (F.col("height") + step).alias("height"))
        paths = paths.unionByName(above)
        if looped:
            paths = paths.groupBy("leaf", "node").agg(F.min("height").alias("height"))
        paths = paths.checkpoint(eager=True)
        jump = (jump.join(jump.select(F.col("node").alias("up"), F.col("up").alias("next")), "up")
                .select("node", F.col("next").alias("up")).checkpoint(eager=True))
        step *= 2
        # every round finishes some path of finite length: if none is, all others meet loops
        before, left = left, jump.count()
        looped = left == before
    return paths.groupBy("leaf", "node").agg(F.min("height").alias("height")) if left else paths


def format_paths(messages: DataFrame, per_conversation: int = 1) -> DataFrame:
    """The best ``per_conversation`` paths of every reply tree, one formatted
    conversation each.

    Reads conv_id, node (unique in the table), parent, role, text and score; other
    columns are ignored. A null role or text is empty, a null score 0, and a null
    conv_id a conversation of its own. Ties go to the longer path, then to the
    smaller leaf. Returns conv_id, path_rank, formatted, and loss: start and length
    (characters) of each span of ``formatted`` that holds a text of the assistant."""
    m = stored(messages.select("conv_id", "node", "parent", "role", "text",
                               F.coalesce("score", F.lit(0.0)).alias("score")), "chat-messages")
    on_path = reply_paths(m).join(m.select("conv_id", "node", "score"), "node")
    ranked = (on_path.groupBy("conv_id", "leaf")
              .agg(F.avg("score").alias("mean"), F.max("height").alias("top"))
              .withColumn("path_rank", F.row_number().over(Window.partitionBy("conv_id").orderBy(
                  F.desc("mean"), F.desc("top"), "leaf")))
              .where(F.col("path_rank") <= per_conversation).select("leaf", "path_rank"))

    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", "<|n|>")
    body = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    turns = (on_path.select("leaf", "node", "height").join(ranked, "leaf")
             .join(m.select("conv_id", "node", head.alias("head"), body.alias("body"),
                            (F.col("role") == LOSS_ROLE).alias("counts")), "node")
             .withColumn("turn", F.concat("head", "body", F.lit(STOP + "\n"))))
    path = ["leaf", "conv_id", "path_rank"]
    before = (Window.partitionBy(*path).orderBy(F.desc("height"))
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    turns = turns.select(*path, "height", "turn", F.when(F.col("counts"), F.struct(
        start.alias("start"), F.length("body").cast("long").alias("length"))).alias("span"))
    in_order = F.array_sort(F.collect_list(F.struct((-F.col("height")).alias("at"), "turn")))
    return (turns.groupBy(*path)
            .agg(F.array_join(F.transform(in_order, lambda t: t.turn), "").alias("formatted"),
                 F.array_sort(F.collect_list("span")).alias("loss"))
            .select("conv_id", "path_rank", "formatted", "loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    parts = F.split(formatted, START.replace("|", r"\|"))
    parts = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2,
                           F.length(part) - F.length(role) - F.lit(len(STOP) + 2))
        return F.struct(unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n"))).alias("role"),
                        unescape(text).alias("text"))
    return F.transform(parts, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, joined."""
    return F.array_join(F.transform(
        loss, lambda s: unescape(F.substring(formatted, s.start.cast("int") + 1, s.length.cast("int")))), "")


def threads(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees with one branch:
    each row answers the one before it. Rows are ordered by turn (null last), then by
    role and text."""
    rows = stored(conversations.select("conv_id", "turn", "role", "text")
                  .withColumn("node", F.monotonically_increasing_id()), "chat-rows")
    order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), F.asc_nulls_last("role"), F.asc_nulls_last("text"), "node")
    return rows.select("conv_id", "node", F.lag("node").over(order).alias("parent"), "role", "text",
                       F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation formatted and read back: conv_id, n_turns, turns_sha256 (of
    role, line feed, text, line feed per turn), loss_chars and loss_sha256 (of all text
    under the loss mask), formatted_chars. An empty table gives no rows."""
    f = format_paths(threads(conversations))
    f = f.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                 read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return f.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"))
