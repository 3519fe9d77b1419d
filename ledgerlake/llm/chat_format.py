r"""Formats conversations for training by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it as
context, then the reply, which alone is trainable. A turn reads
``### role: text</turn>``. Texts and roles cannot forge a mark: a backslash
becomes ``\\``, ``###`` becomes ``\h``, ``</turn>`` becomes ``\e``, and a colon
in a role becomes ``\c``; reading an example back undoes this exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "### ", ": ", "</turn>\n"
ESCAPES = {"###": r"\h", "</turn>": r"\e"}
TARGET_ROLE = "assistant"


def escape(text: Column, also: dict[str, str] | None = None) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for plain, code in {**ESCAPES, **(also or {})}.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column, also: dict[str, str] | None = None) -> Column:
    """Splits at escaped backslashes, so that what follows one is never read as a code."""
    def plain(part: Column) -> Column:
        for mark, code in {**ESCAPES, **(also or {})}.items():
            part = F.replace(part, F.lit(code), F.lit(mark))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")


def training_examples(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text") -> DataFrame:
    """(conv_id, example, text, loss_start, loss_chars), one row per assistant turn.

    The loss mask covers ``loss_chars`` characters of ``text`` from
    ``loss_start`` (from 0): the reply, without its marks. Turns after the last
    reply follow as a closing example without a trainable part, so that no turn
    is lost; so does a conversation without any reply. Turns with equal numbers
    are ordered by role and text, those without a number come first; null roles
    and texts count as empty, and rows with a null id form one conversation. An
    example holds its whole context, so a conversation must fit into a row.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    rows = turns.select(F.col(id_col).alias("conv_id"), F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"], {":": r"\c"}), F.lit(MIDDLE)).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == TARGET_ROLE).alias("reply")))
    marked = whole.select("conv_id", written.alias("w")).withColumn("n", F.size("w"))
    last = F.filter(F.sequence(F.lit(1), F.col("n")), lambda i: F.get("w", i - 1)["reply"] | (i == F.col("n")))
    cut = marked.select("*", F.posexplode(last).alias("example", "upto"))
    target = F.get("w", F.col("upto") - 1)
    context = F.array_join(F.transform(F.slice("w", F.lit(1), F.col("upto") - 1), lambda t: F.concat(
        t["head"], t["body"], F.lit(END))), "")
    return cut.select("conv_id", "example", target.alias("t"), F.concat(context, target["head"]).alias("before")).select(
        "conv_id", "example", F.concat("before", "t.body", F.lit(END)).alias("text"),
        F.length("before").alias("loss_start"),
        F.when(F.col("t.reply"), F.length("t.body")).otherwise(0).alias("loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns of an example as an array of (role, text)."""
    parts = F.split(text, f"{END}")
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.struct(
        unescape(F.substring(p, F.lit(len(START) + 1), F.instr(p, MIDDLE) - len(START) - 1), {":": r"\c"}).alias("role"),
        unescape(F.substring(p, F.instr(p, MIDDLE) + len(MIDDLE), F.length(p))).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Reads examples back: per conversation what they hold and what is trainable, with SHA-256 digests.

    The last example of a conversation holds all its turns. ``turns_sha256``
    covers role, line feed, text, line feed of each; ``loss_sha256`` covers the
    text under all loss masks in order.
    """
    masked = unescape(F.expr("substring(text, loss_start + 1, loss_chars)"))
    rows = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("all"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("example", masked.alias("loss")))).alias("masked"))
    turns = rows.select("conv_id", "formatted_chars", read_turns(F.col("all")).alias("turns"),
                        F.array_join("masked.loss", "").alias("loss"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
