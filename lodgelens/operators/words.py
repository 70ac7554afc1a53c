"""Word and tag statistics over review text.

Words are tokenised with native expressions and counted with a hash aggregate
that combines map-side, so a very frequent word ("the") or a city holding a third
of all rows only shuffles per-partition partial counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.text import is_real_text, review_text, strip_ascii_punctuation, words_of
from lodgelens.operators.aggregates import explode_elements, smallest
from lodgelens.schema import (
    CITY,
    HOTEL_NAME,
    NEGATIVE,
    POSITIVE,
    REVIEW_ID,
    SUMMARY_NEGATIVE_PLACEHOLDERS,
    SUMMARY_POSITIVE_PLACEHOLDERS,
    TAGS,
    YEAR,
)

WORD = "word"
FREQUENCY = "Frequency"


def review_words(
    curated: DataFrame, *, keep: tuple[str, ...] = (REVIEW_ID,), stop_words: Sequence[str] = ()
) -> DataFrame:
    """One row per word occurrence of each review, both halves together, without ``stop_words``."""
    words = explode_elements(curated, words_of(review_text()), WORD, keep)
    return words.where(~F.lower(WORD).isin([word.lower() for word in stop_words])) if stop_words else words


def word_frequency(curated: DataFrame, stop_words: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each word over all reviews; ``stop_words`` are left out in any case."""
    return review_words(curated, keep=(), stop_words=stop_words).groupBy(WORD).agg(F.count(F.lit(1)).alias(FREQUENCY))


def word_frequency_by(curated: DataFrame, key: str) -> DataFrame:
    """Occurrences of each word per value of a key column."""
    return (
        review_words(curated, keep=(key,))
        .groupBy(key, WORD)
        .agg(F.count(F.lit(1)).alias(FREQUENCY))
    )


def word_frequency_by_city(curated: DataFrame) -> DataFrame:
    """Occurrences of each word per city."""
    return word_frequency_by(curated, CITY)


def word_frequency_by_year(curated: DataFrame) -> DataFrame:
    """Occurrences of each word per review year."""
    return word_frequency_by(curated, YEAR)


def tag_frequency(curated: DataFrame) -> DataFrame:
    """Tag occurrences, most used first, ties by tag."""
    return (
        explode_elements(curated, F.col(TAGS), WORD)
        .groupBy(WORD)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col(WORD).asc())
    )


def most_least_used_word(frequencies: DataFrame) -> DataFrame:
    """Most and least frequent word in one aggregate; ties to the smallest word."""
    return frequencies.agg(
        smallest((-F.col(FREQUENCY)).alias("v"), F.col(WORD)).alias("top"),
        smallest(F.col(FREQUENCY), F.col(WORD)).alias("bottom"),
    ).select(
        F.col(f"top.{WORD}").alias("most_word"),
        (-F.col("top.v")).cast("long").alias("most_frequency"),
        F.col(f"bottom.{WORD}").alias("least_word"),
        F.col(f"bottom.{FREQUENCY}").alias("least_frequency"),
    )


def one_word_per_group(frequencies: DataFrame, key: str, *, most: bool) -> DataFrame:
    """One word per group: the most (or least) frequent, ties to the smallest word."""
    rank_value = -F.col(FREQUENCY) if most else F.col(FREQUENCY)
    return (
        frequencies.groupBy(key)
        .agg(smallest(rank_value.alias("v"), F.col(WORD)).alias("pick"))
        .select(
            key,
            F.col(f"pick.{WORD}").alias("Words"),
            (-F.col("pick.v") if most else F.col("pick.v")).cast("long").alias(FREQUENCY),
        )
    )


def most_used_word_by_year(by_year: DataFrame) -> DataFrame:
    """One most frequent word per year, ties to the smallest word."""
    return one_word_per_group(by_year, YEAR, most=True)


def least_used_word_by_year(by_year: DataFrame) -> DataFrame:
    """One least frequent word per year, ties to the smallest word."""
    return one_word_per_group(by_year, YEAR, most=False)


def least_used_word_by_city(by_city: DataFrame) -> DataFrame:
    """One least frequent word per known city, ties to the smallest word."""
    return one_word_per_group(by_city.where(F.col(CITY).isNotNull()), CITY, most=False)


def most_used_words_by_city(by_city: DataFrame) -> DataFrame:
    """Every word tied at each city's top frequency.

    A rank filter lets Spark apply a per-partition group limit before the shuffle
    by city, so only the local leaders of each partition move.
    """
    w = Window.partitionBy(CITY).orderBy(F.col(FREQUENCY).desc())
    return (
        by_city.where(F.col(CITY).isNotNull())
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .select(CITY, F.col(WORD).alias("Words"), FREQUENCY)
    )


def most_used_tag(tags: DataFrame) -> DataFrame:
    """The single most used tag (ties to the smallest tag); no row without tags."""
    return tags.orderBy(F.col("count").desc(), F.col(WORD).asc()).limit(1)


def top_weights(counts: DataFrame, count_column: str, k: int = 200) -> DataFrame:
    """The k most frequent entries with rank and weight = count / top count.

    Spark plans the ordered limit as a per-partition top-k merged once, so only
    k rows per partition reach the final step.
    """
    top = counts.orderBy(F.col(count_column).desc(), F.col(WORD).asc()).limit(k)
    ordered = Window.orderBy(F.col(count_column).desc(), F.col(WORD).asc())
    return top.select(
        F.row_number().over(ordered).cast("int").alias("rank"),
        F.col(WORD),
        F.col(count_column).cast("long").alias("count"),
        (F.col(count_column) / F.max(count_column).over(Window.partitionBy())).alias("weight"),
    )


def top_word_weights(frequencies: DataFrame, k: int = 200) -> DataFrame:
    """The k most frequent words with word-cloud weights."""
    return top_weights(frequencies, FREQUENCY, k)


def top_tag_weights(tags: DataFrame, k: int = 200) -> DataFrame:
    """The k most used tags with word-cloud weights."""
    return top_weights(tags, "count", k)


def city_word_clouds(curated: DataFrame, stop_words: Sequence[str] = (), k: int = 200) -> DataFrame:
    """The k most frequent words of praise and of complaint in each city, with word-cloud weights.

    Punctuation and case don't matter. Counts combine before the shuffle, and the rank filter keeps
    only the leaders of each task.
    """
    halves = F.array(
        *(
            F.struct(F.lit(half).alias("half"), F.when(is_real_text(text, placeholders), F.col(text)).alias("text"))
            for half, text, placeholders in (
                ("positive", POSITIVE, SUMMARY_POSITIVE_PLACEHOLDERS),
                ("negative", NEGATIVE, SUMMARY_NEGATIVE_PLACEHOLDERS),
            )
        )
    )
    texts = curated.where(F.col(CITY).isNotNull()).select(CITY, F.inline(halves))
    words = explode_elements(texts, words_of(strip_ascii_punctuation("text")), WORD, (CITY, "half"))
    counts = words.where(~F.col(WORD).isin([word.lower() for word in stop_words])) if stop_words else words
    counts = counts.groupBy(CITY, "half", WORD).agg(F.count(F.lit(1)).alias("count"))
    cloud = Window.partitionBy(CITY, "half")
    rank = F.row_number().over(cloud.orderBy(F.desc("count"), WORD))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= k)
    return top.select(CITY, "half", "rank", WORD, "count", (F.col("count") / F.max("count").over(cloud)).alias("weight"))


def hotel_weak_points(curated: DataFrame, k: int = 10, least_complaints: int = 5) -> DataFrame:
    """The k words that each hotel's complaints hold most noticeably more often than its city's others.

    ``strength`` compares the two shares in units of their standard error. Words in fewer than
    ``least_complaints`` of the hotel's complaints don't count. Figures of a city are sums over its
    hotels. The counts per hotel are checkpointed, so the complaints are read and split once.
    """
    hotel = [HOTEL_NAME, CITY]
    real = curated.where(F.col(CITY).isNotNull() & is_real_text(NEGATIVE, SUMMARY_NEGATIVE_PLACEHOLDERS))
    # An empty word in each complaint counts the complaints themselves.
    words = F.array_append(F.array_distinct(words_of(strip_ascii_punctuation(NEGATIVE))), F.lit(""))
    counts = explode_elements(real, words, WORD, (*hotel,)).groupBy(*hotel, WORD)
    counts = counts.agg(F.count(F.lit(1)).alias("complaints")).checkpoint()
    of_city = counts.groupBy(CITY, WORD).agg(F.sum("complaints").alias("in_city"))
    own = counts.where("word = ''").select(*hotel, F.col("complaints").alias("n"))
    everyone = of_city.where("word = ''").select(CITY, F.col("in_city").alias("all"))
    found = counts.where((F.col(WORD) != "") & (F.col("complaints") >= least_complaints))
    found = found.join(of_city, [CITY, WORD]).join(own.join(everyone, CITY), hotel)
    n, others = F.col("n"), F.col("all") - F.col("n")
    found = found.where(others > 0).select(
        *hotel,
        WORD,
        "complaints",
        (F.col("complaints") / n).alias("share"),
        ((F.col("in_city") - F.col("complaints")) / others).alias("city_share"),
        (F.col("in_city") / F.col("all")).alias("p"),
        (1 / n + 1 / others).alias("spread"),
    )
    found = found.where("share > city_share").withColumn(
        "strength", (F.col("share") - F.col("city_share")) / F.sqrt(F.col("p") * (1 - F.col("p")) * F.col("spread"))
    )
    rank = F.row_number().over(Window.partitionBy(*hotel).orderBy(F.desc("strength"), WORD))
    columns = [*hotel, "rank", WORD, "complaints", "share", "city_share", "strength"]
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(columns)
