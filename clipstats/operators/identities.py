"""Finding what belongs together under different ids: renamed channels and reuploaded videos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstats.operators.components import connected_components, stored


def channel_identities(reported: DataFrame) -> DataFrame:
    """One lasting identity per ``channel_id``, from all ``channel_id, channel_title`` pairs ever reported.

    Ids that were reported under one title belong together, directly or by a
    chain of other ids and titles: channels and titles are the nodes of a
    graph, and an identity is one of its connected components, named by its
    least channel id.  A null title links nothing; rows without an id are
    ignored.  ``channel_ids`` and ``titles`` count what the identity holds.
    """
    pairs = stored(reported.where("channel_id is not null").select("channel_id", "channel_title").distinct())
    # Ids sort before titles, so that a component's least node is a channel.
    channel, title = F.concat(F.lit("c"), "channel_id"), F.concat(F.lit("t"), "channel_title")
    members = connected_components(pairs.where("channel_title is not null").select(channel.alias("a"), title.alias("b")))
    size = members.groupBy(F.col("component").alias("_of")).agg(
        F.count_if(F.col("node").startswith("c")).alias("channel_ids"), F.count_if(F.col("node").startswith("t")).alias("titles")
    )
    known = members.where(F.col("node").startswith("c")).join(size, F.col("component") == F.col("_of"))
    untitled = F.lit(0).cast("long")
    return pairs.select("channel_id").distinct().join(known, channel == F.col("node"), "left").select(
        "channel_id", F.coalesce(F.substr("component", F.lit(2)), "channel_id").alias("identity_id"),
        F.coalesce("channel_ids", untitled + 1).alias("channel_ids"), F.coalesce("titles", untitled).alias("titles"),
    )


def title_grams(title: Column) -> Column:
    """The distinct three-character sequences of a title; a shorter title is one sequence, an empty one has none."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(title) - 2, F.lit(1)))
    grams = F.array_distinct(F.transform(starts, lambda at: F.substr(title, at, F.lit(3))))
    return F.when(title == "", F.array().cast("array<string>")).otherwise(grams)


def _similar_titles(titles: DataFrame, least: float) -> DataFrame:
    """``channel_id, title, first_at, earlier_title, similarity`` of a channel's titles that are similar and in use earlier.

    Two sets that share enough elements also share one among the rarest of
    each, so titles meet on those only, and no pair of at least this
    similarity is missed.  Titles travel as text, without their sequences, which
    take ten times the room, but with a 64-bit mark: each sequence sets one bit,
    so two titles have at least as many sequences of their own as bits differ.
    Few pairs pass that test, and only their sequences are compared.
    """
    grams = titles.select("channel_id", "title", "first_at", F.explode(title_grams(F.col("title"))).alias("gram"))
    counts = grams.groupBy("channel_id", "gram").agg(F.count(F.lit(1)).alias("n"))
    prefix = F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1
    rarest = grams.join(counts, ["channel_id", "gram"]).groupBy("channel_id", "title", "first_at").agg(
        F.sort_array(F.collect_list(F.struct("n", "gram")))["gram"].alias("ordered"),
        F.bit_or(F.expr("shiftleft(1L, cast(xxhash64(gram) & 63 as int))")).alias("mark"),
    ).withColumn("size", F.size("ordered")).select(
        "channel_id", "title", "first_at", "size", "mark", F.posexplode(F.slice("ordered", F.lit(1), prefix.cast("int"))).alias("place", "gram")
    )
    earlier = rarest.select(
        "channel_id", "gram", F.col("title").alias("earlier_title"), F.col("first_at").alias("_first"), F.col("size").alias("_size"),
        F.col("place").alias("_place"), F.col("mark").alias("_mark"),
    )
    both = F.col("size") + F.col("_size")
    needed = both * (least / (1 + least)) - 1e-6
    differing = F.bit_count(F.col("mark").bitwiseXOR(F.col("_mark")))
    near = (
        (F.col("_first") < F.col("first_at")) & (F.col("title") != F.col("earlier_title")) & (differing <= both - 2 * needed)
        & (F.least(F.col("size") - F.col("place"), F.col("_size") - F.col("_place")) >= needed)
    )
    # Spark may test the similarity first, so the comparison itself waits for the cheap test.
    shared = F.when(near, F.size(F.array_intersect(title_grams(F.col("title")), title_grams(F.col("earlier_title")))))
    return rarest.join(earlier, ["channel_id", "gram"]).where(near).select(
        "channel_id", "title", "first_at", "earlier_title", (shared / (both - shared)).alias("similarity")
    ).where(F.col("similarity") >= least).distinct()


def reuploaded_videos(videos: DataFrame, least: float = 0.8) -> DataFrame:
    """Videos whose channel published another one earlier under nearly the same title.

    Takes the video dimension; rows with a null id, channel, title or publish
    time are ignored.  Case and white space in titles don't matter.
    ``similarity`` is the share of three-character sequences that both titles
    hold.  The original is the most similar earlier video, then the one
    published last, then the one with the least id.

    Equal titles are settled among themselves; only the first video under a
    title is compared with the channel's other titles, each title once.
    """
    title = F.lower(F.trim(F.regexp_replace("video_title", r"(?U)\s+", " ")))
    rows = videos.dropna(subset=["video_id", "channel_id", "video_title", "published_at"]).select(
        "video_id", "channel_id", title.alias("title"), F.unix_micros(F.col("published_at").cast("timestamp")).alias("at"),
        F.col("metadata_last_updated_date").alias("seen"),
    ).where("title <> ''")
    original = F.struct(F.col("video_id").alias("id"), "seen")
    latest_first = F.struct(-F.col("at"), F.col("video_id"))
    before = Window.partitionBy("channel_id", "title").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_same", F.min_by(original, latest_first).over(before))
    again = rows.where("_same is not null").select("video_id", "_same", "channel_id", F.lit(1.0).alias("similarity"))

    first = rows.where("_same is null")
    titles = first.groupBy("channel_id", "title").agg(F.min("at").alias("first_at"))
    similar = _similar_titles(titles, least)
    nearest = Window.partitionBy("channel_id", "title")
    similar = similar.withColumn("_most", F.max("similarity").over(nearest)).where("similarity = _most")
    earlier = rows.select("channel_id", F.col("title").alias("earlier_title"), "at", "video_id", "seen")
    found = similar.join(earlier, ["channel_id", "earlier_title"]).where("at < first_at").groupBy(
        F.col("channel_id").alias("_channel"), F.col("title").alias("_title")
    ).agg(F.min_by(original, latest_first).alias("_near"), F.max("similarity").alias("similarity"))
    near = first.join(found, (F.col("channel_id") == F.col("_channel")) & (F.col("title") == F.col("_title"))).select(
        "video_id", "_near", "channel_id", "similarity"
    )
    return again.union(near).select(
        "video_id", F.col("_same.id").alias("original_video_id"), "channel_id", "similarity",
        F.col("_same.seen").alias("original_last_seen"),
    )
