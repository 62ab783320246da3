"""Chat training rows from every speaker's point of view.

A dialogue between several parties teaches a model to be any of them. For each
participant the dialogue is written once with that speaker as the assistant and
all others as users under their names, and only the assistant's words are
marked for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.llm.tables import read

END = "<|end|>\n"


def _plain(text: Column) -> Column:
    """Text that cannot be taken for one of the format's own marks."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _segments(turns: Column, speaker: Column) -> Column:
    """Pieces of the rendered dialogue, each with whether it is trained on."""
    def turn(t: Column) -> Column:
        own = t["role"] == speaker
        head = F.when(own, "<|assistant|>\n").when(t["role"] == "system", "<|system|>\n").otherwise(
            F.concat(F.lit("<|user name="), _plain(t["role"]), F.lit("|>\n")))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("train")),
                       F.struct(F.concat(_plain(t["text"]), F.lit(END)).alias("text"),
                                F.coalesce(own, F.lit(False)).alias("train")))

    return F.flatten(F.transform(turns, turn))


def _trained_spans(segments: Column) -> Column:
    """Start and end, in characters of the joined text, of the segments to train on."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def step(state: Column, s: Column) -> Column:
        end = state["at"] + F.length(s["text"])
        span = F.array(F.struct(state["at"].alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(s["train"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(segments, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])


def rotate_perspectives(turns: DataFrame, turns_per_part: int = 1000) -> DataFrame:
    """One row per conversation part and participant: ``text`` and ``trained`` spans.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Everyone who speaks takes part, except ``system`` and speakers
    without a name, whose turns are context in every rendering. A dialogue is
    cut every ``turns_per_part`` turn numbers. Each part is rendered for all
    who speak anywhere in the conversation, and opens with the ``system`` turns
    of the parts before it; ``n_turns`` counts these too. Repeated rows count
    once; turns of the same number follow by role and text, those without a
    number form part -1, which opens with all other ``system`` turns. A null
    text is an empty turn.
    """
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(-1)).cast("int")
    turns = turns.select("conv_id", part.alias("part"), F.lit(True).alias("own"), "turn", "role", "text")
    several = turns.groupBy("conv_id").agg(F.collect_set("part").alias("_parts")).filter(F.size("_parts") > 1)
    several = several.withColumnRenamed("conv_id", "_conv")
    before = (turns.filter("role = 'system'").join(several, F.col("conv_id").eqNullSafe(F.col("_conv")))
              .withColumn("_later", F.explode("_parts"))
              .filter((F.col("_later") > F.col("part")) | ((F.col("_later") == -1) & (F.col("part") != -1)))
              .select("conv_id", F.col("_later").alias("part"), F.lit(False).alias("own"), "turn", "role", "text"))
    parts = (turns.unionByName(before).groupBy("conv_id", "part")
             .agg(F.sort_array(F.collect_set(F.struct("own", "turn", "role", "text"))).alias("_turns")))
    speakers = (turns.filter("role <> 'system'").select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker"))
                .distinct())
    rows = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")))
    rows = rows.withColumn("_segments", _segments(F.col("_turns"), F.col("speaker")))
    return rows.select("conv_id", "part", "speaker", F.size("_turns").alias("n_turns"),
                       F.array_join(F.col("_segments.text"), "").alias("text"),
                       _trained_spans(F.col("_segments")).alias("trained"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each of its participants."""
    return rotate_perspectives(read(spark, folder, "conversations"))
