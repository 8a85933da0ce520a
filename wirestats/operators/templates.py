"""The few templates behind many texts of one kind.

Texts are cut into words at spaces.  What a word has before its first digit,
its stem, tells the kind of word that stands in each place; texts of as many
words and the same frequent stems belong together, and rare stems count as
any text.  The template then keeps what all texts of a cluster share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirestats.functions.joins import broadcast_if_small
from wirestats.session import stored

ANY = "<*>"
#: A stem tells texts apart if this share of the texts of its length has it in
#: that place.  Each driver gets the first of these shares that is enough to
#: cover its texts, or else the best one.
STEM_SHARES = [0.02, 0.1, 0.4]
ENOUGH = 0.8


def platform_templates(strings: DataFrame, most: int = 10) -> DataFrame:
    """Up to ``most`` templates of each driver ``d``, from its distinct texts ``p``
    with their ``connections``.

    In a template ``<*>`` stands for any text without spaces, which may be
    empty, once in a word at most; the rest is literal, and as long as it can
    be.  A template has at least two texts and something literal.  Each text
    counts in one template, or in none if its kind is rare.

    The texts are joined only with the frequent stems, which are few, and
    reduced to one row per cluster and place before anything is ordered.
    """
    texts = stored(strings.where(F.col("p").isNotNull()).select("d", "p", "connections", F.split("p", " ").alias("words"))
                   .withColumns({"length": F.size("words"), "stems": F.transform("words", lambda w: F.regexp_extract(w, "^[^0-9]*", 0))}),
                   "template-texts")
    clustered = (texts.join(broadcast_if_small(_frequent_stems(texts)), ["d", "length"], "left")
                 .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(len(STEM_SHARES) - 1)))))
    least = F.get(F.array(*map(F.lit, STEM_SHARES)), "level")
    known = F.transform(F.filter("frequent", lambda s: s["share"] >= least), lambda s: _placed(s["place"], s["stem"]))
    kind = F.transform("stems", lambda stem, place: F.when(F.array_contains(known, _placed(place, stem)), stem))
    clusters = clustered.select("level", "d", kind.alias("kind"), "length", "p", "connections", "words")
    found = _literal_parts(clusters).groupBy("level", "d", "template").agg(
        F.sum("strings").alias("strings"), F.sum("connections").alias("connections"), F.min("example").alias("example"))
    found = found.where((F.col("strings") >= 2) & (F.replace(F.replace("template", F.lit(ANY), F.lit("")), F.lit(" "), F.lit("")) != ""))
    rank = F.row_number().over(Window.partitionBy("level", "d").orderBy(F.desc("strings"), "template"))
    totals = texts.groupBy("d").agg(F.count(F.lit(1)).alias("all"))
    found = (found.withColumn("rank", rank).where(F.col("rank") <= most).join(totals, "d")
             .withColumn("share", F.col("strings") / F.col("all")))
    covered = F.sum("share").over(Window.partitionBy("level", "d"))
    choice = F.struct(F.least(covered, F.lit(ENOUGH)), -F.col("level"))
    best = found.withColumn("choice", choice)
    return (best.withColumn("best", F.max("choice").over(Window.partitionBy("d"))).where("choice = best")
            .select("d", "template", "strings", "connections", "share", "example"))


def _placed(place: Column, stem: Column) -> Column:
    return F.concat(place.cast("string"), F.lit(":"), stem)


def _frequent_stems(texts: DataFrame) -> DataFrame:
    """``frequent`` (place, stem, share) per driver and number of words."""
    held = texts.groupBy("d", "length").agg(F.count(F.lit(1)).alias("held"))
    stems = (texts.select("d", "length", F.posexplode("stems").alias("place", "stem")).groupBy("d", "length", "place", "stem").count()
             .join(held, ["d", "length"]).withColumn("share", F.col("count") / F.col("held"))
             .where(F.col("share") >= min(STEM_SHARES)))
    return stems.groupBy("d", "length").agg(F.collect_list(F.struct("place", "stem", "share")).alias("frequent"))


def _literal_parts(clusters: DataFrame) -> DataFrame:
    """The template of each cluster: what its words share at both ends, place by place.

    The first and the last of some texts in order share as much of their
    beginnings as all of them do; so do the reversed words for their ends."""
    key = ["level", "d", "length", "kind"]
    word = F.col("word")
    places = (clusters.select(*key, "p", "connections", F.posexplode("words").alias("place", "word")).groupBy(*key, "place")
              .agg(F.min(word).alias("first"), F.max(word).alias("last"), F.min(F.reverse(word)).alias("first_end"),
                   F.max(F.reverse(word)).alias("last_end"), F.min(F.length(word)).alias("shortest"),
                   F.count(F.lit(1)).alias("strings"), F.sum("connections").alias("connections"), F.min("p").alias("example")))
    begin = _shared_length(F.col("first"), F.col("last"))
    end = F.least(_shared_length(F.col("first_end"), F.col("last_end")), F.col("shortest") - F.col("begin"))
    part = F.when(F.col("first") == F.col("last"), F.col("first")).otherwise(
        F.concat(F.left("first", F.col("begin")), F.lit(ANY), F.reverse(F.left("first_end", F.col("end")))))
    ordered = F.array_sort(F.collect_list(F.struct("place", "part")))
    return (places.withColumn("begin", begin).withColumn("end", end).withColumn("part", part).groupBy(*key)
            .agg(F.array_join(F.transform(ordered, lambda x: x["part"]), " ").alias("template"), F.max("strings").alias("strings"),
                 F.max("connections").alias("connections"), F.min("example").alias("example")))


def _shared_length(a: Column, b: Column) -> Column:
    """How many characters two texts have in common from the beginning."""
    equal = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: F.coalesce(x == y, F.lit(False)))
    differs = F.array_position(equal, False)
    return F.when(differs > 0, differs - 1).otherwise(F.length(a)).cast("int")
