"""Preference pairs for training: one prompt, a chosen and a rejected completion.

The turns that both conversations begin with are rendered once as the prompt.
What follows is rendered for each side, with a mask of the text to learn from:
what the assistant says, not the frame around it or what others say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
BEGIN, END = "<|im_start|>", "<|im_end|>\n"


def format_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``pair_id, prompt_turns, prompt, chosen, rejected, chosen_mask, rejected_mask`` per pair.

    Both tables hold turns (pair_id, turn, role, text).  Turns count as equal if
    role and text are; the prompt is the longest run of equal turns from the
    first on.  A turn that repeats its number comes after those of smaller role,
    then text; turns without a number come first.  A null role or text is empty.
    Masks are ``begin, end`` ranges of code points of the completion.  A pair
    that only one table has gets an empty other side; one conversation that
    continues the other leaves that one's completion empty.
    """
    both = _conversations(chosen, "chosen").join(_conversations(rejected, "rejected"), "pair_id", "full")
    none = F.array().cast(_TURNS)
    both = both.select("pair_id", *(F.coalesce(side, none).alias(side) for side in ("chosen", "rejected")))
    # The first place at which the two differ; a shorter conversation ends there.
    differ = F.filter(F.sequence(F.lit(0), F.least(F.size("chosen"), F.size("rejected"))),
                      lambda at: ~F.get("chosen", at).eqNullSafe(F.get("rejected", at)) | F.get("chosen", at).isNull())
    both = both.withColumn("prompt_turns", F.get(differ, F.lit(0)))
    sides = {side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1))) for side in ("chosen", "rejected")}
    return both.select("pair_id", "prompt_turns", _render(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
                       *(_render(turns).alias(side) for side, turns in sides.items()),
                       *(_mask(turns).alias(f"{side}_mask") for side, turns in sides.items()))


_TURNS = "array<struct<role:string,text:string>>"


def _conversations(turns: DataFrame, side: str) -> DataFrame:
    text = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    ordered = F.sort_array(F.collect_list(F.struct("turn", *text)))
    return turns.groupBy("pair_id").agg(F.transform(ordered, lambda x: F.struct(x["role"], x["text"])).cast(_TURNS).alias(side))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(BEGIN), turn["role"], F.lit("\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda turn: F.concat(_head(turn), turn["text"], F.lit(END))), "")


def _mask(turns: Column) -> Column:
    """Where the assistant's text and the mark that ends it lie in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(turn["text"]) + len(END)
        span = F.array(F.struct(begin.alias("begin"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == ASSISTANT, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])
