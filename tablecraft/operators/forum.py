"""Forum dump statistics: question/answer scoring, tags, owners, post types.

Answers are always reduced per parent question before they meet the question
table, so the question/answer join is one row per question on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import first_tag, tag_array
from tablecraft.operators.stats import grouped_median

QUESTION = 1
ANSWER = 2

# Post type names by PostTypeId 1..8, as the forum dump documents them.
POST_TYPES = {
    1: "Question",
    2: "Answer",
    3: "Orphaned tag wiki",
    4: "Tag wiki excerpt",
    5: "Tag wiki",
    6: "Moderator nomination",
    7: "Wiki placeholder",
    8: "Privilege wiki",
}

# Languages of the question clustering, indexed 0..14 in this order.
LANGUAGES = [
    "JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
    "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy",
]
LANGUAGE_SPREAD = 50_000


def questions(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("PostTypeId") == QUESTION)


def answers(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("PostTypeId") == ANSWER)


def question_answer_pairs(posts: DataFrame) -> DataFrame:
    """(question_id, answer_id, answer_score) for answers whose parent question exists."""
    q = questions(posts).select(F.col("Id").alias("question_id"))
    a = answers(posts).where(F.col("ParentId").isNotNull()).select(
        F.col("ParentId").alias("question_id"),
        F.col("Id").alias("answer_id"),
        F.col("Score").alias("answer_score"),
    )
    return a.join(q, "question_id", "left_semi")


def _best_answers(posts: DataFrame) -> DataFrame:
    """Highest answer score per id that answers name as their question, never below 0."""
    named = answers(posts).where(F.col("ParentId").isNotNull())
    return named.groupBy(F.col("ParentId").alias("question_id")).agg(
        F.greatest(F.max("Score"), F.lit(0)).alias("high_score")
    )


def question_high_score(posts: DataFrame) -> DataFrame:
    """Highest answer score per answered question, never below 0."""
    q = questions(posts).select(F.col("Id").alias("question_id"))
    return _best_answers(posts).join(q, "question_id", "left_semi")


def language_index(tags: F.Column | str, unknown_index: int = 0) -> F.Column:
    """Index in LANGUAGES of the first tag, ignoring case; unknown or missing give 0."""
    names = F.array(*[F.lit(n.lower()) for n in LANGUAGES])
    pos = F.array_position(names, F.lower(first_tag(tags)))
    return F.when(pos > 0, (pos - 1).cast("int")).otherwise(F.lit(unknown_index))


def posting_vectors(posts: DataFrame) -> DataFrame:
    """Answered question -> (x = language index x 50,000, y = high score)."""
    q = questions(posts).select(F.col("Id").alias("question_id"), language_index("Tags").alias("lang"))
    return _best_answers(posts).join(q, "question_id").select(
        "question_id",
        (F.col("lang").cast("bigint") * LANGUAGE_SPREAD).alias("x"),
        F.col("high_score").cast("bigint").alias("y"),
    )


def group_median(posts: DataFrame) -> DataFrame:
    """Exact median answer score per answered question (even counts truncated toward 0)."""
    pairs = question_answer_pairs(posts)
    return pairs.groupBy("question_id").agg(
        F.median("answer_score").cast("int").alias("median_score")
    )


def posts_by_type(posts: DataFrame) -> DataFrame:
    names = F.create_map(*[x for k, v in POST_TYPES.items() for x in (F.lit(k), F.lit(v))])
    counts = posts.groupBy(F.col("PostTypeId").alias("post_type_id")).agg(F.count("*").alias("count"))
    return counts.select(
        "post_type_id",
        F.coalesce(names[F.col("post_type_id")], F.lit("Unknown")).alias("type"),
        "count",
    )


def untagged_posts_by_type(posts: DataFrame) -> DataFrame:
    return (
        posts.where(F.col("Tags").isNull() | (F.col("Tags") == ""))
        .groupBy(F.col("PostTypeId").alias("post_type_id"))
        .agg(F.count("*").alias("count"))
    )


def tagged_answers(posts: DataFrame) -> DataFrame:
    """Anomaly check: answers carrying tags, which only questions should have."""
    return answers(posts).where(F.col("Tags").isNotNull() & (F.col("Tags") != "")).select(
        "Id", "ParentId", "Tags"
    )


def question_tags(posts: DataFrame) -> DataFrame:
    """(question id, tag) pairs, each tag once per question."""
    return questions(posts).select(
        "Id", F.explode(F.array_distinct(tag_array("Tags"))).alias("tag")
    )


def questions_per_tag(posts: DataFrame) -> DataFrame:
    return question_tags(posts).groupBy("tag").agg(F.count("*").alias("questions"))


def top_tags(posts: DataFrame, k: int = 20) -> DataFrame:
    """The k tags on most questions.

    Counting is a partially aggregated group-by whose state is one counter per
    distinct tag, so it stays cheap however many posts there are; the counts
    are exact and the top-k is a bounded sort.
    """
    return (
        questions_per_tag(posts)
        .orderBy(F.col("questions").desc(), F.col("tag").asc())
        .limit(k)
    )


def top_askers(posts: DataFrame, n: int = 25) -> DataFrame:
    counts = (
        questions(posts)
        .where(F.col("OwnerUserId").isNotNull())
        .groupBy(F.col("OwnerUserId").alias("owner_user_id"))
        .agg(F.count("*").alias("questions"))
    )
    top = counts.orderBy(F.col("questions").desc(), F.col("owner_user_id").asc()).limit(n)
    # The window ranks the n rows kept by the limit.
    rank = F.row_number().over(Window.orderBy(F.col("questions").desc(), F.col("owner_user_id").asc()))
    return top.select("owner_user_id", "questions", rank.alias("rank"))


def posts_with_owner(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Posts whose owner exists in the user table, and the rest (null owners included)."""
    per_owner = posts.groupBy("OwnerUserId").agg(F.count("*").alias("n"))
    known = users.select(F.col("Id").alias("OwnerUserId")).distinct().withColumn("known", F.lit(True))
    joined = per_owner.join(known, "OwnerUserId", "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("unmatched"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def answer_languages(posts: DataFrame) -> DataFrame:
    """Answers of existing questions with their question's language name."""
    names = F.array(*[F.lit(n) for n in LANGUAGES])
    q = questions(posts).select(F.col("Id").alias("ParentId"), language_index("Tags").alias("lang"))
    return answers(posts).join(q, "ParentId").select(
        F.element_at(names, F.col("lang") + 1).alias("language"), F.col("Score").alias("score")
    )


def approx_score_quantiles(posts: DataFrame, qs=(0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate answer-score quantiles per language (fixed-size sketches per group)."""
    qlit = F.array(*[F.lit(float(q)) for q in qs])
    per = answer_languages(posts).groupBy("language").agg(
        F.percentile_approx("score", qlit, accuracy).alias("scores")
    )
    return per.select(
        "language",
        F.posexplode("scores").alias("i", "score"),
    ).select(
        "language",
        F.element_at(qlit, F.col("i") + 1).alias("q"),
        F.col("score").cast("int").alias("score"),
    )


def tag_response_times(posts: DataFrame) -> DataFrame:
    """Questions, answered and accepted ones, and the median hours to a first answer, per tag and year asked.

    Answers are reduced to the earliest of each question before they meet it. An accepted answer
    counts only if it answers that very question. A first answer dated before its question is a negative wait.
    """
    own = answers(posts).where(F.col("ParentId").isNotNull())
    firsts = own.groupBy(F.col("ParentId").alias("Id")).agg(F.min("CreationDate").alias("first_answer"), F.lit(True).alias("is_answered"))
    accepted = own.select(F.col("ParentId").alias("Id"), F.col("Id").alias("AcceptedAnswerId"), F.lit(True).alias("is_accepted")).distinct()
    asked = questions(posts).select("Id", "CreationDate", "AcceptedAnswerId", "Tags").dropDuplicates(["Id"])
    served = asked.join(firsts, "Id", "left").join(accepted, ["Id", "AcceptedAnswerId"], "left")
    wait = F.timestamp_diff("MICROSECOND", F.col("CreationDate"), F.col("first_answer")) / 3.6e9
    tagged = served.select(
        F.explode(F.array_distinct(tag_array("Tags"))).alias("tag"), F.year("CreationDate").alias("year"),
        "is_answered", "is_accepted", wait.alias("hours"),
    )
    counts = tagged.groupBy("tag", "year").agg(
        F.count("*").alias("questions"), F.count("is_answered").alias("answered"), F.count("is_accepted").alias("accepted")
    )
    medians = grouped_median(tagged, ["tag", "year"], "hours").withColumnRenamed("median", "median_hours")
    return counts.join(medians, ["tag", "year"], "left")
