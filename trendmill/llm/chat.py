"""Chat transcripts as training windows of a bounded number of tokens, in plain DataFrame operations.

Prefix sums of the turns' tokens choose the windows: a window holds whole turns.  The
conversation's system turn heads every window, and a limited stretch of the turns before
it is repeated as history.  The loss mask covers each assistant turn once, in the window
where it is new.

A turn is written ``### role: text</turn>`` with a line end.  Where a text holds a control
string itself, a backslash is put into it, or one more if it has some already, so reading
back takes one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"
_WORDS = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]"
#: Tokens of a turn's marks.
MARK_TOKENS = 8


def escape(text: Column) -> Column:
    """Text in which neither ``</turn>`` nor ``### `` occurs."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)/turn>", r"<$1\\/turn>"), r"###(\\*) ", r"###$1\\ ")


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\\/turn>", r"<$1/turn>"), r"###(\\*)\\ ", r"###$1 ")


def count_tokens(text: Column) -> Column:
    """Words, numbers and signs: an estimate that needs no tokenizer."""
    return F.regexp_count(text, F.lit(_WORDS))


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 256,
    tokens: Column | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Windows of all conversations.

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``n_tokens``, ``n_repeated``
    (turns at the head that were new in an earlier window, or the system turn) and
    ``loss``: start and length, in characters, of what is to be learnt.

    ``budget`` bounds a window's tokens; only a turn that is larger than half
    of what system turn and history leave can exceed it, in a window of its own.
    ``tokens`` counts a turn's tokens from the input columns.  A null role or text counts as
    empty; rows without a conversation id form one conversation; turns with equal
    numbers, repeated rows too, stand in the order of role and text.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        (F.coalesce(tokens if tokens is not None else count_tokens(F.col(text_col)), F.lit(0)) + MARK_TOKENS).cast("long").alias("tokens"),
    )
    conversation = Window.partitionBy("conv_id")
    order = conversation.orderBy("turn", "role", "text")
    placed = rows.withColumns({"place": F.row_number().over(order), "end": F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0))})
    placed = placed.withColumn("start", F.col("end") - F.col("tokens"))
    # the first system turn heads every window
    first_system = F.min(F.when(F.col("role") == "system", F.struct("place", "tokens"))).over(conversation)
    placed = placed.withColumn("head", first_system)
    room = F.greatest(F.lit(2), F.lit(budget - history) - F.coalesce(F.col("head.tokens"), F.lit(0)))
    # turns that start in the same half of the room go together; a larger turn stands alone
    half = F.floor(room / 2)
    placed = placed.withColumns({"part": F.floor(F.col("start") / half), "large": F.col("tokens") > half})
    before = F.lag(F.struct("part", "large")).over(order)
    opens = before.isNull() | (before["part"] != F.col("part")) | before["large"] | F.col("large")
    placed = placed.withColumn("opens", opens.cast("int"))
    placed = placed.withColumn("window", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - 1)
    # a turn is repeated in later windows that begin at most `history` tokens after its start
    by_start = conversation.orderBy("start")
    last = F.max("window").over(by_start.rangeBetween(0, history))
    placed = placed.withColumn("last", F.when(F.col("place") == F.col("head.place"), F.max("window").over(conversation)).otherwise(last))
    copies = placed.withColumn("at", F.explode(F.sequence("window", "last")))
    new = F.col("at") == F.col("window")
    mark = F.concat(F.lit("### "), F.url_encode("role"), F.lit(": "))
    piece = F.struct(
        (new | F.coalesce(F.col("place") != F.col("head.place"), F.lit(True))).alias("later"),
        "place",
        new.alias("new"),
        (new & (F.col("role") == "assistant")).alias("learn"),
        F.length(mark).alias("mark"),
        F.concat(mark, "body", F.lit(END)).alias("text"),
    )
    windows = (
        copies.withColumn("body", escape(F.col("text")))
        .groupBy("conv_id", F.col("at").alias("window"))
        .agg(F.array_sort(F.collect_list(piece)).alias("pieces"), F.sum("tokens").alias("n_tokens"))
    )
    # an assistant turn's place in the text: the lengths of the turns before it
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("size"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")),
        lambda done, p: F.struct(
            (done["size"] + F.length(p["text"])).alias("size"),
            F.when(
                p["learn"],
                F.concat(
                    done["loss"],
                    F.array(F.struct((done["size"] + p["mark"]).alias("start"), (F.length(p["text"]) - p["mark"] - len(END)).alias("length"))),
                ),
            )
            .otherwise(done["loss"])
            .alias("loss"),
        ),
    )
    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("text"),
        "n_tokens",
        F.size(F.filter("pieces", lambda p: ~p["new"])).alias("n_repeated"),
        spans["loss"].alias("loss"),
    )


def read_turns(text: Column) -> Column:
    """Role and text of each turn of a window."""
    parts = F.filter(F.split(text, END), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            F.url_decode(F.regexp_extract(p, r"(?s)^### ([^:]*): ", 1)).alias("role"),
            unescape(F.regexp_replace(p, r"(?s)^### [^:]*: ", "")).alias("text"),
        ),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation: its turns without repetition, the texts under the loss mask, and the windows' size."""
    turns = read_turns(F.col("text"))
    learnt = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    # repeated turns stand before the new ones
    parts = windows.select(
        "conv_id",
        F.struct("window", F.slice(turns, F.col("n_repeated") + 1, F.size(turns)).alias("turns"), learnt.alias("learnt")).alias("part"),
        F.length("text").alias("chars"),
    )
    grouped = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    return grouped.select(
        "conv_id",
        F.flatten(F.transform("parts", lambda p: p["turns"])).alias("turns"),
        F.flatten(F.transform("parts", lambda p: p["learnt"])).alias("learnt"),
        "formatted_chars",
    )
