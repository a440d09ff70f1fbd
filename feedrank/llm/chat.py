"""Chat formatting: one training example per assistant reply, with everything before it as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Stands for a line break inside a role, where a plain one would end the role.
ROLE_BREAK = "<|n|>"


def escape(text: Column) -> Column:
    """Adds a backslash between ``<`` and ``|``, after any already there, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Takes the added backslash out again."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_replies(conversations: DataFrame) -> DataFrame:
    """Training examples from conversations (conv_id, turn, role, text), one row per turn.

    Each assistant turn gives one example: all turns before it, then the reply, of which only the
    text is to be learned.  Turns after the last reply answer nothing; they give one more example
    without a learned part, so that the output holds every conversation whole.

    Columns: conv_id, example (position of its last turn, from 1), last (it holds the whole
    conversation), formatted, loss_start and loss_length (the learned characters, from 0).

    Turns are ordered by turn, ties by role and text, null first.  Repeated rows are separate
    turns.  A null role or text counts as empty; rows with a null conv_id form one conversation.
    Other columns are ignored.  An example's length is that of its context, so a conversation's
    output grows with the square of its turns.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def marked(turn: Column) -> Column:
        opening = F.concat(F.lit(START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))
        return F.struct(turn["role"].alias("role"), opening.alias("opening"), escape(turn["text"]).alias("text"))

    whole = turns.select("conv_id", F.transform("turns", marked).alias("turns"), F.size("turns").alias("n"))
    ends = F.filter(F.sequence(F.lit(1), F.col("n")), lambda k: (k == F.col("n")) | (F.element_at("turns", k)["role"] == "assistant"))
    examples = whole.select("conv_id", "turns", "n", F.explode(ends).alias("example")).withColumn("own", F.element_at("turns", F.col("example")))
    before = F.transform(F.slice("turns", F.lit(1), F.col("example") - 1), lambda t: F.concat(t["opening"], t["text"], F.lit(END)))
    context = examples.select("conv_id", "example", "n", "own", F.concat(F.array_join(before, ""), F.col("own.opening")).alias("context"))
    learned = F.when(F.col("own.role") == "assistant", F.char_length("own.text")).otherwise(0)
    return context.select("conv_id", "example", (F.col("example") == F.col("n")).alias("last"),
                          F.concat("context", "own.text", F.lit(END)).alias("formatted"),
                          F.char_length("context").alias("loss_start"), learned.alias("loss_length"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.split(formatted, r"<\|im_end\|>\n")

    def turn(part: Column) -> Column:
        opening = F.substring_index(part, "\n", 1)
        role = F.replace(F.substr(opening, F.lit(len(START) + 1)), F.lit(ROLE_BREAK), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substr(part, F.char_length(opening) + 2)).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def summarize(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its learned text, read back from the formatted examples."""
    learned = unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    turns = F.when(F.col("last"), read_turns(F.col("formatted")))
    read = examples.select("conv_id", "example", F.char_length("formatted").cast("long").alias("chars"), learned.alias("learned"), turns.alias("turns"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    sums = read.select("conv_id", "chars", F.struct("example", "learned").alias("learned"), F.size("turns").cast("long").alias("n"), F.when(F.col("turns").isNotNull(), F.sha2(spoken, 256)).alias("digest"))
    rows = sums.groupBy("conv_id").agg(F.max("n").alias("n_turns"), F.max("digest").alias("turns_sha256"), F.sort_array(F.collect_list("learned")).alias("learned"), F.sum("chars").alias("formatted_chars"))
    text = F.array_join("learned.learned", "")
    return rows.select("conv_id", "n_turns", "turns_sha256", F.char_length(text).cast("long").alias("loss_chars"), F.sha2(text, 256).alias("loss_sha256"), "formatted_chars")
