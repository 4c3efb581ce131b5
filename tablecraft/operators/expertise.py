"""Who knows what in a forum: likely answerers of open questions, and authority among users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import tag_array
from tablecraft.operators.forum import answers, question_tags, questions
from tablecraft.session import checkpoint_dir


def tag_standing(posts: DataFrame) -> DataFrame:
    """(user_id, tag, standing): on how many questions with a tag the accepted answer is the user's."""
    accepted = questions(posts).select("Id", F.col("AcceptedAnswerId").alias("answer_id"))
    given = answers(posts).select(F.col("Id").alias("answer_id"), F.col("ParentId").alias("Id"), F.col("OwnerUserId").alias("user_id"))
    known = accepted.join(given.where("user_id is not null"), ["Id", "answer_id"]).select("Id", "user_id")
    return known.join(question_tags(posts), "Id").groupBy("user_id", "tag").agg(F.count("*").alias("standing"))


def contenders(tag_sets: DataFrame, standing: DataFrame, n: int) -> DataFrame:
    """(tags, user_id) of all who can be among the ``n`` best of a set of tags, and few others.

    The n-th best standing in any tag of a set is a bar that n users reach. Whoever reaches it too, by the sum over the
    set, has at least the bar divided by the number of tags in one of them. The standings of that size alone sum to a
    second, higher bar that n users reach; whoever cannot reach it with all other tags just below that size is out.
    """
    place = F.row_number().over(Window.partitionBy("tag").orderBy(F.desc("standing"), "user_id"))
    nth = standing.withColumn("place", place).where(F.col("place") <= n).groupBy("tag").agg(
        F.when(F.count("*") == n, F.min("standing")).otherwise(0).alias("nth")
    )
    barred = tag_sets.select("tags", F.explode("tags").alias("tag")).join(nth, "tag")
    sets = barred.withColumn("least", F.ceil(F.max("nth").over(Window.partitionBy("tags")) / F.size("tags")))
    # The lowest bar of a tag leaves out most of its users before they meet the sets.
    strong = standing.join(sets.groupBy("tag").agg(F.min("least").alias("lowest")), "tag").where("standing >= lowest")
    known = sets.join(strong.select("tag", "user_id", "standing"), "tag").where("standing >= least").groupBy("tags", "least", "user_id").agg(
        F.sum("standing").alias("sum"), F.count("*").alias("met")
    )
    most = F.col("sum") + (F.size("tags") - F.col("met")) * F.greatest(F.col("least") - 1, F.lit(0))
    bar = F.nth_value("sum", n).over(Window.partitionBy("tags").orderBy(F.desc("sum")))
    return known.withColumn("most", most).withColumn("bar", bar).where("bar is null or most >= bar").select("tags", "user_id")


def suggest_answerers(posts: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    """For each open question without an answer, the ``k`` users with the highest standing in its tags.

    Returns question_id, rank (from 1, ties to the smaller id), user_id and score, the sum of the standings. Only
    users of the table ``users`` count, and never the asker. Questions with the same tags share
    one ranking, and only the users who can be in it are summed.
    """
    answered = answers(posts).select(F.col("ParentId").alias("question_id"))
    open_ = questions(posts).where("ClosedDate is null").select(
        F.col("Id").alias("question_id"), F.col("OwnerUserId").alias("asker"), F.array_sort(F.array_distinct(tag_array("Tags"))).alias("tags")
    ).where("size(tags) > 0").join(answered, "question_id", "left_anti")
    standing = tag_standing(posts).join(users.select(F.col("Id").alias("user_id")), "user_id", "left_semi")
    able = contenders(open_.select("tags").distinct(), standing, k + 1)  # one more, who may be the asker
    scores = able.select("tags", "user_id", F.explode("tags").alias("tag")).join(standing, ["tag", "user_id"]).groupBy("tags", "user_id").agg(F.sum("standing").alias("score"))
    best = lambda key: F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "user_id"))
    few = scores.withColumn("rank", best("tags")).where(F.col("rank") <= k + 1).drop("rank")
    named = open_.join(few, "tags").where("asker is null or asker <> user_id").withColumn("rank", best("question_id"))
    return named.where(F.col("rank") <= k).select("question_id", "rank", "user_id", "score")


def authority(posts: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """(user_id, authority) of everyone who asked a question that another answered, or answered one.

    Each answer links the asker to its author. In every round all users hand their authority on in equal parts
    to the users they link to, or to everyone if to none, and get ``damping`` times what they receive plus an equal
    share of the rest. Authority sums to 1. Each round is written below the checkpoint folder; one number of it reaches the driver.
    """
    checkpoint_dir(posts.sparkSession)
    asked = questions(posts).select(F.col("Id").alias("ParentId"), F.col("OwnerUserId").alias("a"))
    links = answers(posts).select("ParentId", F.col("OwnerUserId").alias("b")).join(asked, "ParentId").where("a <> b").groupBy("a", "b").count()
    shares = links.join(links.groupBy("a").agg(F.sum("count").alias("all")), "a").select("a", "b", (F.col("count") / F.col("all")).alias("share")).checkpoint()
    users = shares.select(F.col("a").alias("user_id")).union(shares.select("b")).groupBy("user_id").agg(F.lit(0.0).alias("nothing")).checkpoint()
    n = users.count()
    now = users.select("user_id", F.lit(1.0 / max(n, 1)).alias("authority"))
    givers = shares.select(F.col("a").alias("user_id")).distinct()
    for _ in range(rounds if n else 0):
        handed = now.join(givers, "user_id", "left_semi").agg(F.sum("authority")).first()[0]
        received = shares.join(now, F.col("a") == F.col("user_id")).groupBy(F.col("b").alias("user_id")).agg(F.sum(F.col("share") * F.col("authority")).alias("received"))
        everyone = (1 - damping) / n + damping * (1 - handed) / n
        now = users.join(received, "user_id", "left").select("user_id", (F.lit(everyone) + damping * F.coalesce("received", "nothing")).alias("authority")).checkpoint()
    return now
