"""Format conversations for training, with a loss mask, by Spark expressions only.

A conversation's turns are collected as structs and sorted.  Each run of turns by one role becomes one
block, whose texts stay apart by a marker:

``<|role|>text<|next|>text<|end|>``

Control strings inside a role or text are escaped, so the output can be read back exactly.  The
output comes in segments, each with a flag that says whether it counts for the loss: the texts of
assistants do, markers and other roles don't.

Defined results: a null text or role is empty.  Turns sort by ``turn``, null first, then by role and
text, so repeated turn numbers have one order.  A conversation is one training example, and so one
row however long it is.  Rows with a null id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.common import quoted

OPEN, SHUT, NEXT, END = "<|", "|>", "<|next|>", "<|end|>"
LEARNED = "assistant"


def escaped(text: Column) -> Column:
    """Double each backslash, then part ``<|`` and ``|>`` by one, which no other text can then show."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit(OPEN), F.lit("<\\|")), F.lit(SHUT), F.lit("|\\>"))


def unescaped(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("|\\>"), F.lit(SHUT)), F.lit("<\\|"), F.lit(OPEN))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def formatted(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
              text_col: str = "text") -> DataFrame:
    """Per conversation: ``segments`` (text, whether it counts for the loss) and their ``formatted`` text."""
    turn = F.struct(quoted(turn_col).alias("turn"), escaped(F.coalesce(quoted(role_col), F.lit(""))).alias("role"),
                    escaped(F.coalesce(quoted(text_col), F.lit(""))).alias("text"))
    sorted_turns = turns.groupBy(quoted(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(turn: Column, place: Column) -> Column:
        before = F.when(place == 0, F.lit(None)).otherwise(F.get(F.col("turns"), place - 1).role)
        marker = F.when(place == 0, F.concat(F.lit(OPEN), turn.role, F.lit(SHUT))).when(
            before == turn.role, F.lit(NEXT)).otherwise(F.concat(F.lit(END + OPEN), turn.role, F.lit(SHUT)))
        return F.array(F.struct(marker.alias("text"), F.lit(False).alias("loss")),
                       F.struct(turn.text.alias("text"), (turn.role == LEARNED).alias("loss")))

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    marked = sorted_turns.select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), last).alias("segments"))
    return marked.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def read_back(output: DataFrame) -> DataFrame:
    """Add to formatted conversations the ``turns`` (role, text) read from the text, and the ``learned`` texts."""
    blocks = F.split("formatted", r"<\|end\|>")  # the last piece is what follows the last end: nothing

    def turns(block: Column) -> Column:
        role = unescaped(F.substring(F.substring_index(block, SHUT, 1), 3, 1 << 30))
        texts = F.split(F.regexp_replace(block, r"(?s)^<\|.*?\|>", ""), r"<\|next\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    learned = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescaped(s.text))
    return output.withColumn("turns", F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))).withColumn(
        "learned", learned)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and sum up what the output says of each."""
    read = read_back(formatted(turns))
    learned = F.array_join("learned", "")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
