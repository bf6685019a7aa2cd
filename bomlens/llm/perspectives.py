"""Chat examples from every participant's point of view.

A dialogue between several parties teaches a model to be any of them. For
each participant the whole dialogue is rendered with that speaker as the
assistant and the others as named users, and only the assistant's words are
marked to be learnt.

A dialogue has no size limit, so it is rendered in parts of a fixed number of
turns. Which part a turn belongs to follows from its rank over all turns, and
no task ever holds a whole dialogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.operators.ordering import with_global_rank
from bomlens.staging import materialize

TURNS_PER_PART = 64
UNKNOWN_SPEAKER = "unknown"
#: Instructions to all parties, spoken by none of them.
NARRATORS = ("system",)


def rotated_dialogues(turns: DataFrame) -> DataFrame:
    """One row per conversation, perspective and part: conv_id, perspective,
    part (from 0), first_turn (position of its first turn, from 0), n_turns,
    text and learn.

    ``turns`` has conv_id, turn, role (the speaker) and text. ``text`` is the
    rendered part; ``learn`` has its character ranges (end exclusive) that the
    assistant says, the closing mark included. Parts in order give the whole
    dialogue.

    Nothing said can forge a turn: marks inside a text get a second bar
    (``<||end|>``), and a speaker's name loses brackets, bars and line breaks.

    Repeated rows count once. Turns with the same number are ordered by
    speaker and text, turns without a number come last. A null speaker is
    "unknown"; a null text renders as an empty one. System turns keep their
    role in every perspective and have none of their own, so a conversation
    of system turns alone gives no rows. Rows with a null conv_id belong to no
    conversation and are left out.
    """
    own = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.translate(F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_SPEAKER)), "<|>\r\n", "_____").alias(
            "speaker"
        ),
        F.replace(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit("<|"), F.lit("<||")).alias("said"),
    )
    own = own.where("conv_id is not null").distinct()
    order = [F.col("conv_id").asc(), F.col("turn").asc_nulls_last(), F.col("speaker").asc(), F.col("said").asc()]
    ranked = materialize(with_global_rank(own, order, "rank"))
    begins = ranked.groupBy("conv_id").agg(F.min("rank").alias("begin"))
    placed = ranked.join(begins, "conv_id").withColumn("position", F.col("rank") - F.col("begin"))
    speakers = (
        ranked.where(~F.col("speaker").isin(*NARRATORS))
        .select("conv_id", F.col("speaker").alias("perspective"))
        .distinct()
    )
    seen = placed.join(speakers, "conv_id")
    is_own = F.col("speaker") == F.col("perspective")
    head = (
        F.when(is_own, F.lit("<|assistant|>\n"))
        .when(F.col("speaker").isin(*NARRATORS), F.concat(F.lit("<|"), "speaker", F.lit("|>\n")))
        .otherwise(F.concat(F.lit("<|user name="), "speaker", F.lit("|>\n")))
    )
    body = F.concat("said", F.lit("<|end|>"))
    part = F.floor(F.col("position") / TURNS_PER_PART)
    grouped = (
        seen.select(
            "conv_id",
            "perspective",
            part.alias("part"),
            F.struct(
                "position", head.alias("head"), body.alias("body"), is_own.alias("own")
            ).alias("said"),
        )
        .groupBy("conv_id", "perspective", "part")
        .agg(F.sort_array(F.collect_list("said")).alias("said"))
    )
    start = F.struct(
        F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("learn")
    )

    def add(state, turn):
        begin = state["at"] + F.length(turn["head"])
        end = begin + F.length(turn["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(
            (end + 1).alias("at"),
            F.when(turn["own"], F.concat(state["learn"], span)).otherwise(state["learn"]).alias("learn"),
        )

    return grouped.select(
        "conv_id",
        "perspective",
        "part",
        F.element_at("said", 1)["position"].alias("first_turn"),
        F.size("said").alias("n_turns"),
        F.concat(
            F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["body"])), "\n"), F.lit("\n")
        ).alias("text"),
        F.aggregate("said", start, add, lambda state: state["learn"]).alias("learn"),
    )
