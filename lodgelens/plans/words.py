"""Word and tag jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators import sketches as SK
from lodgelens.operators import words as W
from lodgelens.plans.tables import curated_reviews as curated
from lodgelens.plans.sql_curated import CURATED_CTE, REVIEW_WORDS_SQL
from lodgelens.session import shared_dir


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all reviews."""
    return W.word_frequency(curated(spark, data_dir))


def word_frequency_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word per city."""
    return W.word_frequency_by_city(curated(spark, data_dir))


def word_frequency_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word per review year."""
    return W.word_frequency_by_year(curated(spark, data_dir))


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.tag_frequency(curated(spark, data_dir))


def most_least_used_word(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.most_least_used_word(W.word_frequency(curated(spark, data_dir)))


def most_used_word_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One most frequent word per year, ties to the smallest word."""
    return W.most_used_word_by_year(W.word_frequency_by_year(curated(spark, data_dir)))


def least_used_word_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least frequent word per year, ties to the smallest word."""
    return W.least_used_word_by_year(W.word_frequency_by_year(curated(spark, data_dir)))


def most_used_words_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.most_used_words_by_city(W.word_frequency_by_city(curated(spark, data_dir)))


def least_used_word_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least frequent word per known city, ties to the smallest word."""
    return W.least_used_word_by_city(W.word_frequency_by_city(curated(spark, data_dir)))


def most_used_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.most_used_tag(W.tag_frequency(curated(spark, data_dir)))


def top_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k most frequent words with word-cloud weights."""
    return W.top_word_weights(W.word_frequency(curated(spark, data_dir)))


def top_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k most used tags with word-cloud weights."""
    return W.top_tag_weights(W.tag_frequency(curated(spark, data_dir)))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.approx_distinct_words(curated(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.approx_top_words(curated(spark, data_dir))


#: Frequent words that say nothing about a stay.
CLOUD_STOP_WORDS = "a an and as at for had i in is it no not of on so the to too very was we were with".split()


def city_word_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most frequent words of praise and of complaint in each city."""
    return W.city_word_clouds(curated(spark, data_dir), CLOUD_STOP_WORDS)


def hotel_weak_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each hotel's guests complain about more often than others in its city."""
    shared_dir(spark)
    return W.hotel_weak_points(curated(spark, data_dir))


# Reference SQL (DuckDB) for the exact jobs above.

_WORDS_CTE = f"WITH words AS ({REVIEW_WORDS_SQL})\n"
_TAGS_CTE = CURATED_CTE + ", tags AS (SELECT unnest(Tags) AS word FROM curated)\n"

WORD_FREQUENCY_SQL = _WORDS_CTE + "SELECT word, count(*) AS Frequency FROM words GROUP BY word"
WORD_FREQUENCY_BY_CITY_SQL = (
    _WORDS_CTE + "SELECT City_Hotel, word, count(*) AS Frequency FROM words GROUP BY City_Hotel, word"
)
WORD_FREQUENCY_BY_YEAR_SQL = (
    _WORDS_CTE
    + "SELECT Review_Year, word, count(*) AS Frequency FROM words GROUP BY Review_Year, word"
)
TAG_FREQUENCY_SQL = (
    _TAGS_CTE + "SELECT word, count(*) AS count FROM tags GROUP BY word ORDER BY count DESC, word"
)
MOST_LEAST_USED_WORD_SQL = _WORDS_CTE + """
, f AS (SELECT word, count(*) AS Frequency FROM words GROUP BY word)
SELECT (SELECT word FROM f ORDER BY Frequency DESC, word LIMIT 1) AS most_word,
       (SELECT Frequency FROM f ORDER BY Frequency DESC, word LIMIT 1) AS most_frequency,
       (SELECT word FROM f ORDER BY Frequency, word LIMIT 1) AS least_word,
       (SELECT Frequency FROM f ORDER BY Frequency, word LIMIT 1) AS least_frequency
"""
_ONE_WORD_PER_GROUP_SQL = """
, f AS (SELECT {key}, word, count(*) AS Frequency FROM words {where} GROUP BY {key}, word)
SELECT {key}, word AS Words, Frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY Frequency {direction}, word) AS rn
  FROM f) WHERE rn = 1
"""
MOST_USED_WORD_BY_YEAR_SQL = _WORDS_CTE + _ONE_WORD_PER_GROUP_SQL.format(
    key="Review_Year", where="", direction="DESC"
)
LEAST_USED_WORD_BY_YEAR_SQL = _WORDS_CTE + _ONE_WORD_PER_GROUP_SQL.format(
    key="Review_Year", where="", direction="ASC"
)
LEAST_USED_WORD_BY_CITY_SQL = _WORDS_CTE + _ONE_WORD_PER_GROUP_SQL.format(
    key="City_Hotel", where="WHERE City_Hotel IS NOT NULL", direction="ASC"
)
MOST_USED_WORDS_BY_CITY_SQL = _WORDS_CTE + """
, f AS (SELECT City_Hotel, word, count(*) AS Frequency FROM words
        WHERE City_Hotel IS NOT NULL GROUP BY City_Hotel, word)
SELECT City_Hotel, word AS Words, Frequency FROM (
  SELECT *, max(Frequency) OVER (PARTITION BY City_Hotel) AS top FROM f) WHERE Frequency = top
"""
MOST_USED_TAG_SQL = _TAGS_CTE + """
SELECT word, count(*) AS count FROM tags GROUP BY word ORDER BY count DESC, word LIMIT 1
"""
_TOP_WEIGHTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY c DESC, word) AS INTEGER) AS rank, word, c AS count,
       c / max(c) OVER () AS weight
FROM (SELECT word, c FROM counted ORDER BY c DESC, word LIMIT 200)
"""
TOP_WORD_WEIGHTS_SQL = (
    _WORDS_CTE + ", counted AS (SELECT word, count(*) AS c FROM words GROUP BY word)\n" + _TOP_WEIGHTS_SQL
)
TOP_TAG_WEIGHTS_SQL = (
    _TAGS_CTE + ", counted AS (SELECT word, count(*) AS c FROM tags GROUP BY word)\n" + _TOP_WEIGHTS_SQL
)
_PLAIN_WORDS_SQL = r"""regexp_split_to_array(lower(regexp_replace({}, '[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{{|}}~]', '', 'g')), '\s+')"""
CITY_WORD_CLOUDS_SQL = CURATED_CTE + f"""
, texts AS (
  SELECT City_Hotel, 'positive' AS half, Positive_Review AS t FROM curated WHERE Positive_Review NOT IN ('No Positive', 'Nothing')
  UNION ALL
  SELECT City_Hotel, 'negative', Negative_Review FROM curated WHERE Negative_Review NOT IN ('No Negative', 'Nothing')),
words AS (SELECT City_Hotel, half, unnest({_PLAIN_WORDS_SQL.format("t")}) AS word FROM texts WHERE City_Hotel IS NOT NULL),
counts AS (SELECT City_Hotel, half, word, count(*) AS count FROM words
           WHERE word NOT IN ('', {", ".join(f"'{word}'" for word in CLOUD_STOP_WORDS)}) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY City_Hotel, half ORDER BY count DESC, word) AS rank,
                  count / max(count) OVER (PARTITION BY City_Hotel, half) AS weight FROM counts)
SELECT City_Hotel, half, rank, word, count, weight FROM ranked WHERE rank <= 200
"""
HOTEL_WEAK_POINTS_SQL = CURATED_CTE + f"""
, complaints AS (SELECT row_number() OVER () AS id, Hotel_Name, City_Hotel, Negative_Review AS t FROM curated
                 WHERE City_Hotel IS NOT NULL AND Negative_Review NOT IN ('No Negative', 'Nothing')),
words AS (SELECT DISTINCT id, Hotel_Name, City_Hotel, unnest({_PLAIN_WORDS_SQL.format("t")}) AS word FROM complaints),
h AS (SELECT Hotel_Name, City_Hotel, count(*) AS n FROM complaints GROUP BY ALL),
c AS (SELECT City_Hotel, count(*) AS everyone FROM complaints GROUP BY ALL),
hw AS (SELECT Hotel_Name, City_Hotel, word, count(*) AS k FROM words WHERE word <> '' GROUP BY ALL),
cw AS (SELECT City_Hotel, word, sum(k) AS in_city FROM hw GROUP BY ALL),
shares AS (SELECT Hotel_Name, City_Hotel, word, k, k / n AS share, (in_city - k) / (everyone - n) AS city_share,
                  in_city / everyone AS p, 1 / n + 1 / (everyone - n) AS spread
           FROM hw JOIN h USING (Hotel_Name, City_Hotel) JOIN c USING (City_Hotel) JOIN cw USING (City_Hotel, word)
           WHERE k >= 5 AND everyone > n),
ranked AS (SELECT *, (share - city_share) / sqrt(p * (1 - p) * spread) AS strength FROM shares WHERE share > city_share)
SELECT Hotel_Name, City_Hotel, rank, word, k AS complaints, share, city_share, strength FROM (
  SELECT *, row_number() OVER (PARTITION BY Hotel_Name, City_Hotel ORDER BY strength DESC, word) AS rank FROM ranked)
WHERE rank <= 10
"""
