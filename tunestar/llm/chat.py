"""Chat dialogues told from each participant's side.

For every speaker of a conversation one rendering is made: that speaker's turns are
the assistant's, those of all others are named users'.  A mask marks the assistant's
words, the part to learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns rendered into one row; a longer dialogue goes on in further rows.
TURNS_PER_PART = 512


def perspectives(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", speaker: str = "role", text: str = "text", instructions: str = "system") -> DataFrame:
    """Renderings of every conversation for each of its speakers.

    Returns ``conv_id``, ``perspective`` (the speaker who is the assistant), ``part``
    (from 0), ``n_turns``, ``rendered`` and ``assistant_spans``: start and length in
    characters of each stretch to learn from, with its end mark.  Turns are written as
    ``<|im_start|>assistant``, ``<|im_start|>user name=...`` or, for the speaker named
    ``instructions``, ``<|im_start|>system``, which is never a perspective.

    Repeated rows count once.  Turns of equal number go by speaker, then text; those
    without a number come first.  A null text is empty, a null speaker is named
    ``unknown``, rows without a conversation are left out.  A part covers turn numbers
    in steps of ``TURNS_PER_PART``, so no conversation has to fit into one row.
    """
    rows = turns.select(
        F.col(conversation).alias("conv_id"),
        F.col(order).cast("long").alias("turn"),
        F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).where("conv_id is not null").distinct()
    part = F.greatest(F.lit(0), F.floor(F.coalesce("turn", F.lit(0)) / TURNS_PER_PART)).cast("long")
    parts = rows.groupBy("conv_id", part.alias("part")).agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    speakers = rows.where(F.col("speaker") != instructions).select("conv_id", F.col("speaker").alias("perspective")).distinct()

    def head(t):
        return (
            F.when(t["speaker"] == F.col("perspective"), F.lit("<|im_start|>assistant\n"))
            .when(t["speaker"] == instructions, F.lit("<|im_start|>system\n"))
            .otherwise(F.concat(F.lit("<|im_start|>user name="), t["speaker"], F.lit("\n")))
        )

    pieces = F.transform("turns", lambda t: F.struct((t["speaker"] == F.col("perspective")).alias("own"), head(t).alias("head"), F.concat(t["text"], F.lit("<|im_end|>")).alias("body")))
    told = parts.join(speakers, "conv_id").select("conv_id", "perspective", "part", pieces.alias("pieces"))
    rendered = F.concat_ws("\n", F.transform("pieces", lambda p: F.concat(p["head"], p["body"])))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate(
        "pieces",
        empty,
        lambda s, p: F.struct(
            (s["at"] + F.length(p["head"]) + F.length(p["body"]) + 1).alias("at"),
            F.when(p["own"], F.concat(s["spans"], F.array(F.struct((s["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))))).otherwise(s["spans"]).alias("spans"),
        ),
        lambda s: s["spans"],
    )
    return told.select("conv_id", "perspective", "part", F.size("pieces").cast("long").alias("n_turns"), rendered.alias("rendered"), spans.alias("assistant_spans"))
