"""Text analytics: tokenizing, word counts, term ranking and an inverted index.

Term ranking scans the articles once for the whole term list (one exploded
intersection per article), instead of one pass per term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import WHITESPACE_CLASS
from tablecraft.operators.forum import LANGUAGES

#: Terms that articles are ranked by unless others are given.
DEFAULT_TERMS = LANGUAGES


def split_paths(paths: str) -> list[str]:
    """Comma-separated path list: entries trimmed, empty entries skipped."""
    return [p.strip() for p in paths.split(",") if p.strip()]


def read_text_lines(spark: SparkSession, paths: str) -> DataFrame:
    """One row per line (split at line feeds only) of the listed text files or folders."""
    found = split_paths(paths)
    if not found:
        raise ValueError("no input paths given")
    return spark.read.option("lineSep", "\n").text(found).withColumnRenamed("value", "line")


def tokenize_words(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row per token; every single white-space character separates, empties kept."""
    return lines.select(
        F.col(column).alias("line"),
        F.explode(F.split(F.col(column), WHITESPACE_CLASS, -1)).alias("word"),
    )


def word_count(tokens: DataFrame, keep_empty: bool = False, fold_case: bool = True) -> DataFrame:
    w = F.col("word")
    t = tokens if keep_empty else tokens.where(w.isNotNull() & (w != ""))
    key = F.lower(w) if fold_case else w
    return t.groupBy(key.alias("word")).agg(F.count("*").alias("count"))


def word_count_variants(tokens: DataFrame) -> DataFrame:
    """Counts under three rules from one pass: raw, non-empty, and case-folded."""
    w = F.col("word")
    variants = F.array(
        F.struct(F.lit("raw").alias("variant"), w.alias("word")),
        F.when(w != "", F.struct(F.lit("non_empty").alias("variant"), w.alias("word"))),
        F.when(w != "", F.struct(F.lit("folded").alias("variant"), F.lower(w).alias("word"))),
    )
    exploded = tokens.select(F.explode(F.filter(variants, lambda s: s.isNotNull())).alias("v"))
    return exploded.groupBy("v.variant", "v.word").agg(F.count("*").alias("count"))


WORD_COUNT_VIEW_SQL = """
SELECT word, count(*) AS count
FROM (SELECT lower(word) AS word FROM {tokens} WHERE word IS NOT NULL AND word <> '')
GROUP BY word
ORDER BY count DESC, word ASC
"""

TOKENS_VIEW_SQL = """
SELECT line, word FROM {lines} LATERAL VIEW explode(split(line, '[ \\\\t\\\\n\\\\r\\\\x0B\\\\f]', -1)) t AS word
"""


def word_count_sql(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The word count written as SQL over views: lines -> tokens -> counts."""
    tokens = spark.sql(TOKENS_VIEW_SQL, lines=lines)
    return spark.sql(WORD_COUNT_VIEW_SQL, tokens=tokens)


def _pieces(text: str = "text") -> F.Column:
    return F.split(F.col(text), " ", -1)


def term_document_count(articles: DataFrame, term: str = "Java") -> DataFrame:
    """Article rows whose text, split at single spaces, has a piece equal to term."""
    return articles.agg(
        F.count_if(F.coalesce(F.array_contains(_pieces(), F.lit(term)), F.lit(False))).alias("documents")
    ).select(F.lit(term).alias("term"), "documents")


def _terms_frame(spark: SparkSession, terms: list[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(terms)), "pos int, term string")


def _term_hits(articles: DataFrame, terms: list[str]) -> DataFrame:
    wanted = F.array(*[F.lit(t) for t in terms])
    return articles.select("title", F.explode(F.array_intersect(_pieces(), wanted)).alias("term"))


def rank_terms(articles: DataFrame, terms: list[str] = DEFAULT_TERMS, keep_zero: bool = True) -> DataFrame:
    """Rank terms by article count in one scan; ties by list position."""
    spark = articles.sparkSession
    counts = _term_hits(articles, terms).groupBy("term").agg(F.count("*").alias("documents"))
    frame = _terms_frame(spark, terms)
    joined = frame.join(counts, "term", "left" if keep_zero else "inner")
    joined = joined.select("pos", "term", F.coalesce(F.col("documents"), F.lit(0)).cast("bigint").alias("documents"))
    # One row per listed term, so the global ranking window is small.
    rank = F.row_number().over(Window.orderBy(F.col("documents").desc(), F.col("pos").asc()))
    return joined.select("term", "documents", rank.alias("rank"))


def term_titles(articles: DataFrame, terms: list[str] = DEFAULT_TERMS) -> DataFrame:
    """Each pair of a term and the title of an article containing it, once; for any number of articles."""
    return _term_hits(articles, terms).select("term", "title").distinct()


def inverted_index(articles: DataFrame, terms: list[str] = DEFAULT_TERMS) -> DataFrame:
    """Term -> sorted distinct titles of the articles containing it.

    A term's titles are one value; where they may exceed a task's memory, take :func:`term_titles`.
    """
    return term_titles(articles, terms).groupBy("term").agg(F.array_sort(F.collect_list("title")).alias("titles"))


def rank_terms_from_index(articles: DataFrame, terms: list[str] = DEFAULT_TERMS) -> DataFrame:
    return rank_terms(articles, terms, keep_zero=False)


def parse_articles(lines: DataFrame, column: str = "line") -> DataFrame:
    """Split '<page><title>T</title><text>X</text></page>' lines into title and text, one row per line.

    A line without the mark between them has a null title, and all of it is text.
    """
    head, mid, tail = "<page><title>", "</title><text>", "</text></page>"
    line = F.col(column)
    cut = F.instr(line, mid)
    title = F.substring(line, len(head) + 1, F.greatest(cut - len(head) - 1, F.lit(0)))
    rest_start = cut + len(mid)
    rest_len = F.length(line) - rest_start + 1 - F.when(line.endswith(tail), len(tail)).otherwise(0)
    text = F.substring(line, rest_start, F.greatest(rest_len, F.lit(0)))
    return lines.select(F.when(cut > 0, title).alias("title"), F.when(cut > 0, text).otherwise(line).alias("text"))


def article_keywords(articles: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` words that best set each article (title, text) apart: often in it, and in few others.

    The score is the word's occurrences times the log of the number of articles over that of articles with
    the word. Words are those of :func:`word_count`; ties go to the smaller one. Articles that differ in
    the case of A to Z alone are one.
    """
    plain = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = articles.select("title", plain.alias("text"))
    # a title may stand over several texts, which a digest tells apart at every recomputation
    digest = F.unhex(F.md5("text")).alias("digest")
    total = texts.select("title", digest).distinct().count()
    # taken before the text is split, the digest is computed once for each text, not for each word
    unique = texts.distinct().select("title", digest, "text")
    words = unique.select("title", "digest", F.explode(F.split("text", WHITESPACE_CLASS, -1)).alias("word"))
    uses = words.where("word <> ''").groupBy("title", "digest", F.lower("word").alias("word")).agg(F.count("*").alias("n"))
    # n is above 0 everywhere, but reading it here lets both sides of the join share one shuffled count of the words
    spread = uses.groupBy("word").agg(F.count_if(F.col("n") > 0).alias("articles"))
    score = F.round(F.col("n") * F.log(F.lit(float(total)) / F.col("articles")), 6)
    # with one row for each word, spread is the small side of every partition, and uses need no sorting by word
    scored = uses.join(spread.hint("shuffle_hash"), "word").withColumn("score", score)
    rank = F.row_number().over(Window.partitionBy("title", "digest").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("title", "rank", "word", "score")
