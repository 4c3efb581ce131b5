"""Forum jobs bound to the ``posts`` and ``forum_users`` tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators import expertise, forum, intkmeans
from tablecraft.operators.sliced_join import join_in_slices
from tablecraft.session import read_table

log = logging.getLogger(__name__)


def _posts(spark, base):
    return read_table(spark, base, "posts")


_LANG_LIST = "[" + ", ".join(f"'{n.lower()}'" for n in forum.LANGUAGES) + "]"
_LANG_NAMES = "[" + ", ".join(f"'{n}'" for n in forum.LANGUAGES) + "]"
_LANG_INDEX_SQL = (
    f"coalesce(list_position({_LANG_LIST}, lower(CASE WHEN regexp_matches(Tags, '<[^>]*>') "
    "THEN regexp_extract(Tags, '<([^>]*)>', 1) END)) - 1, 0)"
)


def question_answer_pairs(spark: SparkSession, base: str) -> DataFrame:
    return forum.question_answer_pairs(_posts(spark, base))


QUESTION_ANSWER_PAIRS_SQL = """
SELECT q.Id AS question_id, a.Id AS answer_id, a.Score AS answer_score
FROM posts a JOIN posts q ON a.ParentId = q.Id
WHERE a.PostTypeId = 2 AND q.PostTypeId = 1
"""


def question_high_score(spark: SparkSession, base: str) -> DataFrame:
    return forum.question_high_score(_posts(spark, base))


QUESTION_HIGH_SCORE_SQL = f"""
SELECT question_id, greatest(max(answer_score), 0) AS high_score
FROM ({QUESTION_ANSWER_PAIRS_SQL}) p GROUP BY question_id
"""


def posting_vectors(spark: SparkSession, base: str) -> DataFrame:
    return forum.posting_vectors(_posts(spark, base))


POSTING_VECTORS_SQL = f"""
SELECT h.question_id, CAST({_LANG_INDEX_SQL} AS BIGINT) * 50000 AS x, CAST(h.high_score AS BIGINT) AS y
FROM ({QUESTION_HIGH_SCORE_SQL}) h JOIN posts q ON q.Id = h.question_id
"""


def group_median(spark: SparkSession, base: str) -> DataFrame:
    return forum.group_median(_posts(spark, base))


GROUP_MEDIAN_SQL = f"""
SELECT question_id, CAST(trunc(quantile_cont(answer_score, 0.5)) AS INTEGER) AS median_score
FROM ({QUESTION_ANSWER_PAIRS_SQL}) p GROUP BY question_id
"""


def sample_per_group(spark: SparkSession, base: str) -> DataFrame:
    return intkmeans.sample_per_group(forum.posting_vectors(_posts(spark, base)), k=3, seed=42)


def _starting_centres(vectors: DataFrame) -> DataFrame:
    return intkmeans.number_centres(intkmeans.sample_per_group(vectors, k=3, seed=42))


def nearest_centroid(spark: SparkSession, base: str) -> DataFrame:
    vectors = forum.posting_vectors(_posts(spark, base))
    centres = intkmeans.collect_centres(_starting_centres(vectors))
    return intkmeans.assign(vectors, centres)


def kmeans_lloyd(spark: SparkSession, base: str) -> DataFrame:
    vectors = forum.posting_vectors(_posts(spark, base)).cache()
    start = intkmeans.collect_centres(_starting_centres(vectors))
    result = intkmeans.lloyd(vectors, start, eta=20, max_rounds=120)
    vectors.unpersist()
    rows = [(i, x, y, result.rounds) for i, x, y in result.centres]
    return spark.createDataFrame(rows, "centre_index int, x bigint, y bigint, rounds int")


def forum_question_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Whole job: vectors, seeded starting centres, integer k-means, language report."""
    vectors = forum.posting_vectors(_posts(spark, base)).cache()
    start = intkmeans.collect_centres(_starting_centres(vectors))
    result = intkmeans.lloyd(vectors, start, eta=20, max_rounds=120)
    log.info("question clustering ran %d rounds", result.rounds)
    summary = intkmeans.cluster_language_summary(vectors, result.centres).orderBy("median_score", "centre_index")
    out = spark.createDataFrame(summary.collect(), summary.schema)  # one row for each centre
    vectors.unpersist()
    return out


def cluster_language_summary(spark: SparkSession, base: str) -> DataFrame:
    return forum_question_clusters(spark, base)


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return forum.approx_score_quantiles(_posts(spark, base))


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return forum.table_row_counts(
        {"posts": _posts(spark, base), "forum_users": read_table(spark, base, "forum_users")}
    )


TABLE_ROW_COUNTS_SQL = """
SELECT 'posts' AS table_name, count(*) AS rows FROM posts
UNION ALL SELECT 'forum_users', count(*) FROM forum_users
"""


def posts_by_type(spark: SparkSession, base: str) -> DataFrame:
    return forum.posts_by_type(_posts(spark, base))


POSTS_BY_TYPE_SQL = """
SELECT PostTypeId AS post_type_id,
  CASE PostTypeId WHEN 1 THEN 'Question' WHEN 2 THEN 'Answer' WHEN 3 THEN 'Orphaned tag wiki'
    WHEN 4 THEN 'Tag wiki excerpt' WHEN 5 THEN 'Tag wiki' WHEN 6 THEN 'Moderator nomination'
    WHEN 7 THEN 'Wiki placeholder' WHEN 8 THEN 'Privilege wiki' ELSE 'Unknown' END AS type,
  count(*) AS count
FROM posts GROUP BY PostTypeId
"""


def untagged_posts_by_type(spark: SparkSession, base: str) -> DataFrame:
    return forum.untagged_posts_by_type(_posts(spark, base))


UNTAGGED_POSTS_BY_TYPE_SQL = """
SELECT PostTypeId AS post_type_id, count(*) AS count FROM posts
WHERE Tags IS NULL OR Tags = '' GROUP BY PostTypeId
"""


def tagged_answers(spark: SparkSession, base: str) -> DataFrame:
    return forum.tagged_answers(_posts(spark, base))


TAGGED_ANSWERS_SQL = """
SELECT Id, ParentId, Tags FROM posts WHERE PostTypeId = 2 AND Tags IS NOT NULL AND Tags <> ''
"""


def questions_per_tag(spark: SparkSession, base: str) -> DataFrame:
    return forum.questions_per_tag(_posts(spark, base))


QUESTIONS_PER_TAG_SQL = """
SELECT tag, count(DISTINCT Id) AS questions FROM (
  SELECT Id, unnest(regexp_extract_all(Tags, '<([^>]+)>', 1)) AS tag FROM posts WHERE PostTypeId = 1)
GROUP BY tag
"""


def approx_top_tags(spark: SparkSession, base: str) -> DataFrame:
    return forum.top_tags(_posts(spark, base), 20)


def top_askers(spark: SparkSession, base: str) -> DataFrame:
    return forum.top_askers(_posts(spark, base), 25)


TOP_ASKERS_SQL = """
SELECT OwnerUserId AS owner_user_id, count(*) AS questions,
       CAST(row_number() OVER (ORDER BY count(*) DESC, OwnerUserId ASC) AS INTEGER) AS rank
FROM posts WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL
GROUP BY OwnerUserId ORDER BY questions DESC, owner_user_id ASC LIMIT 25
"""


def posts_with_owner(spark: SparkSession, base: str) -> DataFrame:
    return forum.posts_with_owner(_posts(spark, base), read_table(spark, base, "forum_users"))


POSTS_WITH_OWNER_SQL = """
SELECT count(*) FILTER (WHERE OwnerUserId IN (SELECT Id FROM forum_users)) AS matched,
       count(*) FILTER (WHERE OwnerUserId IS NULL OR OwnerUserId NOT IN (SELECT Id FROM forum_users)) AS unmatched
FROM posts
"""


def tag_response_times(spark: SparkSession, base: str) -> DataFrame:
    return forum.tag_response_times(_posts(spark, base))


TAG_RESPONSE_TIMES_SQL = """
WITH a AS (SELECT ParentId, Id, CreationDate FROM posts WHERE PostTypeId = 2),
q AS (SELECT DISTINCT Id, CreationDate, AcceptedAnswerId, unnest(regexp_extract_all(Tags, '<([^>]+)>', 1)) AS tag FROM posts WHERE PostTypeId = 1),
s AS (SELECT q.tag, q.Id, year(q.CreationDate) AS year, count(a.Id) > 0 AS answered,
             coalesce(bool_or(a.Id = q.AcceptedAnswerId), false) AS accepted,
             (epoch_us(min(a.CreationDate)) - epoch_us(any_value(q.CreationDate))) / 3.6e9 AS hours
      FROM q LEFT JOIN a ON a.ParentId = q.Id GROUP BY 1, 2, 3)
SELECT tag, CAST(year AS INTEGER) AS year, count(*) AS questions, count(*) FILTER (WHERE answered) AS answered,
       count(*) FILTER (WHERE accepted) AS accepted, median(hours) AS median_hours
FROM s GROUP BY 1, 2
"""


def post_authors(spark: SparkSession, base: str, slice_size: int = 1_000_000) -> DataFrame:
    """Every post with its author's name and reputation; at most ``slice_size`` users are copied to the tasks at a time."""
    posts = _posts(spark, base).select(F.col("Id").alias("post_id"), F.col("OwnerUserId").alias("owner_user_id"))
    users = read_table(spark, base, "forum_users").select("Id", F.col("DisplayName").alias("display_name"), F.col("Reputation").alias("reputation"))
    return join_in_slices(posts, users, "owner_user_id", "Id", slice_size)


POST_AUTHORS_SQL = """
SELECT p.Id AS post_id, p.OwnerUserId AS owner_user_id, u.DisplayName AS display_name, u.Reputation AS reputation
FROM posts p LEFT JOIN forum_users u ON u.Id = p.OwnerUserId
"""


def suggest_answerers(spark: SparkSession, base: str) -> DataFrame:
    """The three users most likely to know the answer to each open question that has none."""
    return expertise.suggest_answerers(_posts(spark, base), read_table(spark, base, "forum_users"), 3)


SUGGEST_ANSWERERS_SQL = """
WITH t AS (SELECT DISTINCT Id, unnest(regexp_extract_all(Tags, '<([^>]+)>', 1)) AS tag FROM posts WHERE PostTypeId = 1),
s AS (SELECT a.OwnerUserId AS user_id, tag, count(*) AS standing
      FROM posts q JOIN posts a ON a.Id = q.AcceptedAnswerId AND a.ParentId = q.Id AND a.PostTypeId = 2 JOIN t ON t.Id = q.Id
      WHERE q.PostTypeId = 1 AND a.OwnerUserId IN (SELECT Id FROM forum_users) GROUP BY 1, 2),
r AS (SELECT q.Id AS question_id, s.user_id, sum(standing) AS score
      FROM posts q JOIN t ON t.Id = q.Id JOIN s USING (tag)
      WHERE q.PostTypeId = 1 AND q.ClosedDate IS NULL AND NOT EXISTS (SELECT 1 FROM posts a WHERE a.PostTypeId = 2 AND a.ParentId = q.Id)
        AND s.user_id IS DISTINCT FROM q.OwnerUserId GROUP BY 1, 2)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, user_id) AS rank, user_id, CAST(score AS BIGINT) AS score
FROM r QUALIFY rank <= 3
"""


def forum_authority(spark: SparkSession, base: str, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """How much each user's answers are sought, those by sought users' own standing included."""
    return expertise.authority(_posts(spark, base), rounds, damping)
