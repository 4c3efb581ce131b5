"""Article jobs bound to the ``articles`` table: term counts, ranking, inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators import text
from tablecraft.session import read_table


def _articles(spark, base):
    return read_table(spark, base, "articles")


_TERMS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i}, '{t}')" for i, t in enumerate(text.DEFAULT_TERMS)
) + ") AS t(pos, term)"
_TERM_LIST = "[" + ", ".join(f"'{t}'" for t in text.DEFAULT_TERMS) + "]"


def term_document_count(spark: SparkSession, base: str) -> DataFrame:
    return text.term_document_count(_articles(spark, base), "Java")


TERM_DOCUMENT_COUNT_SQL = """
SELECT 'Java' AS term, count(*) FILTER (WHERE list_contains(string_split(text, ' '), 'Java')) AS documents
FROM articles
"""


def rank_terms(spark: SparkSession, base: str) -> DataFrame:
    return text.rank_terms(_articles(spark, base))


_TERM_HITS_SQL = f"""
SELECT title, unnest(list_intersect(list_distinct(string_split(text, ' ')), {_TERM_LIST})) AS term
FROM articles WHERE text IS NOT NULL
"""

RANK_TERMS_SQL = f"""
WITH c AS (SELECT term, count(*) AS n FROM ({_TERM_HITS_SQL}) h GROUP BY term)
SELECT t.term, coalesce(c.n, 0) AS documents,
       CAST(row_number() OVER (ORDER BY coalesce(c.n, 0) DESC, t.pos ASC) AS INTEGER) AS rank
FROM ({_TERMS_SQL}) t LEFT JOIN c ON t.term = c.term
"""


def rank_terms_from_index(spark: SparkSession, base: str) -> DataFrame:
    return text.rank_terms_from_index(_articles(spark, base))


RANK_TERMS_FROM_INDEX_SQL = f"""
WITH c AS (SELECT term, count(*) AS n FROM ({_TERM_HITS_SQL}) h GROUP BY term)
SELECT t.term, c.n AS documents,
       CAST(row_number() OVER (ORDER BY c.n DESC, t.pos ASC) AS INTEGER) AS rank
FROM ({_TERMS_SQL}) t JOIN c ON t.term = c.term
"""


def inverted_index(spark: SparkSession, base: str) -> DataFrame:
    return text.inverted_index(_articles(spark, base))


INVERTED_INDEX_SQL = f"""
SELECT term, list_sort(list(DISTINCT title)) AS titles FROM ({_TERM_HITS_SQL}) h GROUP BY term
"""


def article_keywords(spark: SparkSession, base: str) -> DataFrame:
    return text.article_keywords(_articles(spark, base))


ARTICLE_KEYWORDS_SQL = r"""
WITH a AS (SELECT DISTINCT title, text FROM articles),
w AS (SELECT title, lower(word) AS word, count(*) AS n
      FROM (SELECT title, unnest(regexp_split_to_array(text, '[ \t\n\r\x0B\f]')) AS word FROM a) WHERE word <> '' GROUP BY 1, 2),
d AS (SELECT word, count(*) AS articles FROM w GROUP BY 1),
s AS (SELECT title, word, round(n * ln((SELECT count(*) FROM a) / articles), 6) AS score FROM w JOIN d USING (word)),
r AS (SELECT title, CAST(row_number() OVER (PARTITION BY title ORDER BY score DESC, word) AS INTEGER) AS rank, word, score FROM s)
SELECT * FROM r WHERE rank <= 5
"""
