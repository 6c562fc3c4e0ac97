"""Format conversations for training, in windows of a token budget.

A conversation becomes one or more windows of whole turns. Running sums of turn tokens choose where a
window begins. Every window starts with the conversation's system turn, then repeats a limited
number of tokens of the turns before it, and then holds its own turns. Loss is taken on the
assistant texts among its own turns only, so that each counts once however often it is repeated.

A turn reads ``<s>role``, a line break, the text, and ``</s>`` with a line break. Control strings inside
texts and roles get a backslash after their first character, and strings that look like
such an escape one more, so that unescape gives back every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUDGET = 2048
HISTORY = 512

_CONTROL = r"(/?s>|/?INST\]|<SYS>>|</SYS>>|\|)"
_END = "</s>\n"


def escape(text: Column) -> Column:
    """``text`` without the control strings <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>> and <|."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")


def estimate_tokens(text: Column) -> Column:
    """A cautious number of tokens: one for three plain letters, about one for an accented or Cyrillic and 1.5 for a Chinese one."""
    extra_bytes = F.octet_length(text) - F.length(text)
    return F.ceil((F.length(text) * 5 + extra_bytes * 9) / 15)


def format_chats(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: str | None = None) -> DataFrame:
    """Windows of each conversation: conv_id, window, formatted, repeated and loss.

    ``turns`` has conv_id, turn, role and text. formatted is the text of the window, repeated the
    number of its leading turns that an earlier window holds too, and loss an array of (start,
    length) in code points: the assistant texts to learn. ``tokens`` names a column with the number of tokens of each
    turn's text; without it, or where it is null, the number is estimated (``estimate_tokens``).

    The own turns of a window hold at most ``budget`` tokens less ``history`` and the system turn, unless a
    single turn has more than half of that; no turn is ever cut. Turns are ordered by turn, then role and
    text; repeated rows are turns of their own. Null texts and roles are empty, a null turn comes
    first, and rows without a conv_id form one conversation. Other columns are not read.
    """
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("turn", "role", "text")
    own = Window.partitionBy("conv_id", "window")
    told = (
        turns.select(
            "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
            (F.col(tokens) if tokens else F.lit(None)).cast("long").alias("counted"),
        )
        .withColumn("place", F.row_number().over(ordered))
        .withColumn("tokens", F.coalesce("counted", estimate_tokens(F.col("text"))) + 2)
        .withColumn("system", (F.col("place") == 1) & (F.col("role") == "system"))
        .withColumn("room", F.greatest(F.lit(budget - history) - F.sum(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(whole), F.lit(2)))
        .withColumn("upto", F.sum("tokens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("half", F.floor((F.col("upto") - 1) / (F.col("room") / 2)))
        .withColumn("long", F.col("tokens") > F.col("room") / 2)
        .withColumn("begins", (F.lag("half").over(ordered) != F.col("half")) | F.col("long") | F.lag("long").over(ordered))
        .withColumn("window", F.sum(F.coalesce(F.col("begins"), F.lit(False)).cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("window", F.col("window") - F.min("window").over(whole))
        .withColumn("piece", F.concat(F.lit("<s>"), _role(F.col("role")), F.lit("\n"), escape(F.col("text")), F.lit(_END)))
        .withColumn("skip", F.length(_role(F.col("role"))) + 4)
    )
    last = F.max("window").over(whole)
    prompt = F.first(F.when(F.col("system"), F.struct("piece", "skip")), ignorenulls=True).over(ordered)
    parts = told.withColumns(
        {
            "last": last,
            "prompt": F.when(F.row_number().over(own.orderBy("place")) == 1, prompt),
            "recalled": (F.max("upto").over(own) - F.col("upto") + F.col("tokens") <= history) & ~F.col("system"),
        }
    )
    none = F.lit(None)
    mine = F.struct(F.col("window"), F.lit(2).alias("kind"), F.col("place"), F.col("piece"), F.when(F.col("role") == "assistant", F.col("skip")).alias("skip"))
    again = F.struct((F.col("window") + 1).alias("window"), F.lit(1).alias("kind"), F.col("place"), F.col("piece"), none.cast("int").alias("skip"))
    system = F.struct(F.col("window"), F.lit(0).alias("kind"), F.lit(0).alias("place"), F.col("prompt.piece").alias("piece"), none.cast("int").alias("skip"))
    every = F.array(
        mine, F.when(F.col("recalled") & (F.col("window") < F.col("last")), again), F.when((F.col("window") > 0) & F.col("prompt").isNotNull(), system)
    )
    packed = (
        parts.select("conv_id", F.explode(F.array_compact(every)).alias("p"))
        .groupBy("conv_id", "p.window")
        .agg(F.array_sort(F.collect_list(F.struct("p.kind", "p.place", "p.piece", "p.skip"))).alias("p"))
    )
    placed = F.aggregate(
        "p",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")),
        lambda s, x: F.struct(
            (s.at + F.length(x.piece)).alias("at"),
            F.when(x.skip.isNull(), s.loss)
            .otherwise(
                F.concat(s.loss, F.array(F.struct((s.at + x.skip).alias("start"), (F.length(x.piece) - x.skip - len(_END)).alias("length"))))
            )
            .alias("loss"),
        ),
        lambda s: s.loss,
    )
    return packed.select(
        "conv_id",
        "window",
        F.array_join("p.piece", "").alias("formatted"),
        F.size(F.filter("p", lambda x: x.kind < 2)).alias("repeated"),
        placed.alias("loss"),
    )


def read_chats(windows: DataFrame) -> DataFrame:
    """The turns that ``format_chats`` wrote, from its windows: conv_id, window, place, role, text and learned.

    learned is the part of the turn under the loss, null where there is none.
    """
    pieces = F.slice(F.split("formatted", _END), F.col("repeated") + 1, F.size(F.split("formatted", _END)) - 1 - F.col("repeated"))
    ends = F.transform("loss", lambda x: F.named_struct(F.lit("end"), x.start + x.length, F.lit("text"), F.substring("formatted", x.start + 1, x.length)))
    before = F.slice(F.split("formatted", _END), F.lit(1), F.col("repeated"))
    starts = F.aggregate(before, F.lit(0), lambda s, x: s + F.length(x) + len(_END))
    turns = windows.select("conv_id", "window", starts.alias("first"), ends.alias("ends"), F.posexplode(pieces).alias("place", "piece"))
    order = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("first") + F.sum(F.length("piece") + len(_END)).over(order) - len(_END)
    return turns.withColumn("end", end).select(
        "conv_id",
        "window",
        "place",
        _plain_role(F.substring_index(F.substring("piece", 4, 1 << 30), "\n", 1)).alias("role"),
        unescape(F.expr("substring(piece, locate('\\n', piece) + 1)")).alias("text"),
        unescape(F.get(F.filter("ends", lambda x: x.end == F.col("end")), F.lit(0)).text).alias("learned"),
    )


def _role(role: Column) -> Column:
    """A role on one line."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _plain_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def digest_chats(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of turns and learned text per conversation."""
    windows = format_chats(turns)
    sizes = windows.groupBy("conv_id").agg(F.sum(F.length("formatted")).alias("formatted_chars"))
    back = (
        read_chats(windows)
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("window", "place", "role", "text", "learned"))).alias("t"))
        .select(
            "conv_id",
            F.size("t").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("t", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
            F.array_join("t.learned", "").alias("learned"),
        )
    )
    return back.join(sizes, back["conv_id"].eqNullSafe(sizes["conv_id"])).select(
        back["conv_id"],
        "n_turns",
        "turns_sha256",
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
