r"""Conversations as training windows of a limited length.

Turns become marked strings. Running sums of their tokens cut a conversation
into spans of whole turns; each window holds one span, before it the turns
that end the span before, as history, and first of all the system turn. Loss
is counted on assistant texts, each only in the window whose span it lies in.

A turn reads ``<|turn|>role<|text|>text<|end|>``. Where a role or text holds a
control string, such as ``<|end|>``, ``</s>`` or ``[INST]``, a backslash is put
behind its first character, and one more if backslashes stand there already,
so :func:`unescape` restores every text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tryline.llm.staging import Staging, decoded

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character, < or [, in the control strings.
CONTROL = r"(?=\||/?s>|/?INST\])"
ESCAPED = re.compile(rf"([<\[])\\(\\*){CONTROL}")
MARKED = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
#: Turns summed together before the sums run over a whole conversation.
BLOCK = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def turns_of(window: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted window."""
    return [(unescape(role), unescape(text)) for role, text in MARKED.findall(window)]


def _count_tokens(turns: DataFrame, count_tokens: Callable[[list[str]], list[int]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_tokens(decoded(batch["marked"].cast(pa.binary())))
            yield batch.append_column("tokens", pa.array([max(1, n) for n in counts], pa.int64()))

    return turns.mapInArrow(run, StructType([*turns.schema.fields, StructField("tokens", LongType())]))


def format_windows(
    turns: DataFrame, count_tokens: Callable[[list[str]], list[int]], span_tokens: int = 768, history_tokens: int = 256,
    conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (ascending), ``formatted``,
    ``repeated`` (turns at its beginning that an earlier window has already)
    and ``loss``, the stretches ``begin`` to ``end`` of ``formatted`` to learn.

    A span takes the turns that begin within ``span_tokens`` tokens, so a
    window has at most the system turn, the history and these, and the rest of
    the last turn; turns are never cut. ``history_tokens`` must not exceed
    ``span_tokens``. A system turn is kept in every window if it comes first.
    NULL roles and texts count as empty, and turns without a ``conv_id``
    as one conversation. Turns with the same number, repeated
    rows too, all stay, sorted by role and text; turns without one come
    first. An empty table gives an empty result. Other columns are not read.
    """
    if history_tokens > span_tokens:
        raise ValueError("the history must not be longer than a span")
    stage = Staging(turns.sparkSession, "chat-windows")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    marked = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"),
        F.concat(F.lit(TURN), escape(role), F.lit(TEXT)).alias("head"), escape(text).alias("body"),
    ).withColumn("marked", F.concat("head", "body", F.lit(END)))
    counted = stage.write(_count_tokens(marked, count_tokens).withColumn("block", F.floor(F.coalesce("turn", F.lit(0)) / BLOCK)))

    # Running sums within blocks of turns, and over the blocks of a conversation.
    before = (Window.unboundedPreceding, -1)
    blocks = counted.groupBy("conv_id", "block").agg(F.sum("tokens").alias("block_tokens"))
    blocks = stage.write(blocks.select(
        F.col("conv_id").alias("of"), F.col("block").alias("number"),
        F.coalesce(F.sum("block_tokens").over(Window.partitionBy("conv_id").orderBy("block").rowsBetween(*before)), F.lit(0)).alias("earlier"),
    ))
    in_block = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "marked").rowsBetween(*before)
    placed = stage.write(
        counted.withColumn("start", F.coalesce(F.sum("tokens").over(in_block), F.lit(0)))
        .join(blocks, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number"))).withColumn("start", F.col("start") + F.col("earlier"))
        .withColumn("span", F.floor(F.col("start") / span_tokens))
        .select("conv_id", "start", "span", "role", "head", "body", "marked")
    )
    is_system = (F.col("start") == 0) & (F.col("role") == "system")
    last = F.when(is_system, F.col("span")).otherwise(F.floor((F.col("start") + history_tokens) / span_tokens))
    members = placed.withColumn("window", F.explode(F.sequence("span", last)))
    system = placed.filter(is_system).select(F.col("conv_id").alias("of"), F.col("marked").alias("system"))
    spans = members.filter("window = span").select("conv_id", "window").distinct()
    again = spans.filter("window > 0").join(system, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("span"), F.lit("system").alias("role"),
        F.lit("").alias("head"), F.lit("").alias("body"), F.col("system").alias("marked"), "window",
    )
    # A window holds a bounded number of tokens, however long its conversation is.
    so_far = Window.partitionBy("conv_id", "window").orderBy("start").rowsBetween(*before)
    begin = F.coalesce(F.sum(F.length("marked")).over(so_far), F.lit(0)) + F.length("head")
    is_new = F.col("window") == F.col("span")
    loss = F.when(is_new & (F.col("role") == "assistant"), F.struct(begin.alias("begin"), (begin + F.length("body")).alias("end")))
    return (
        members.unionByName(again).withColumn("loss", loss).withColumn("new", is_new)
        .groupBy("conv_id", "window").agg(
            F.array_join(F.sort_array(F.collect_list(F.struct("start", "marked")))["marked"], "").alias("formatted"),
            F.count_if(~F.col("new")).alias("repeated"),
            F.sort_array(F.collect_list("loss")).alias("loss"),
            F.bool_or("new").alias("has_new"),
        )
        .filter("has_new").drop("has_new").withColumnRenamed("conv_id", conv_col)
    )
