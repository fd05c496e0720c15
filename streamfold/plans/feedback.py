"""What users say about the app: ratings by release, and phrases of unhappy and happy reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.functions.messages import as_text, computed_once, parse
from streamfold.functions.schemas import resolve_schema
from streamfold.functions.text import with_normalized_text
from streamfold.operators.themes import learn_themes
from streamfold.plans.messages import review_messages
from streamfold.session import new_workspace
from streamfold.sources.tables import load_table, scan, write_new

# Two or more runs of digits joined by dots, each short enough for an INT.
RELEASE_TEXT = r"^[0-9]{1,9}(\.[0-9]{1,9})+\z"
# A letter or number with the letters, marks and numbers right after it.
WORD = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"


def released_messages(messages: DataFrame, schema: str = "review_id STRING, review_rating INT") -> DataFrame:
    """Messages with their position, time, payload fields and ``release``: the first two numbers of
    the app version, NULL where none can be read.

    Versions written as JSON numbers have no release: 6.1 and 6.10 would coincide.
    """
    parsed = parse(messages, f"{schema}, author_app_version STRING", flag=None)
    # A JSON number can be read as a double, a string cannot.
    as_number = F.from_json(as_text("value"), "author_app_version DOUBLE")["author_app_version"]
    version = F.col("payload.author_app_version")
    numbers = F.split(version, r"\.")
    release = F.when(as_number.isNull() & version.rlike(RELEASE_TEXT),
                     F.concat_ws(".", numbers[0].cast("int"), numbers[1].cast("int")))
    fields = [f"payload.{f.name}" for f in resolve_schema(schema).fields]
    return computed_once(parsed, "topic", "partition", "offset", "timestamp", *fields, release.alias("release"))


def rated_releases(messages: DataFrame) -> DataFrame:
    """The messages with a review id, a rating from 1 to 5 and a release."""
    return released_messages(messages).where(F.col("review_id").isNotNull() & F.col("review_rating").between(1, 5)
                                             & F.col("release").isNotNull())


def release_ratings(messages: DataFrame) -> DataFrame:
    """Per app release (the first two numbers of the version): reviews, average rating, and its
    change from the next lower release present.

    Each review counts once per release, with its last message. The final window runs over one row
    per release.
    """
    rows = rated_releases(messages)
    numbers = F.split("release", r"\.")
    last = F.max(F.struct("timestamp", "topic", "partition", "offset", "review_rating")).alias("last")
    per_review = rows.groupBy(numbers[0].cast("int").alias("major"), numbers[1].cast("int").alias("minor"),
                              "review_id").agg(last)
    releases = per_review.groupBy("major", "minor").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("last.review_rating").alias("avg_rating"))
    named = releases.withColumn("release", F.concat_ws(".", "major", "minor"))
    before = Window.orderBy("major", "minor")
    return named.select("release", "reviews", "avg_rating",
                        F.lag("release").over(before).alias("previous_release"),
                        (F.col("avg_rating") - F.lag("avg_rating").over(before)).alias("rating_change"))


def review_words(current: DataFrame) -> DataFrame:
    """``review_id``, ``review_rating`` and ``words`` of the reviews that have an id and a text.

    Words are in lower case and Unicode NFC; whatever is no letter, mark or number parts them.
    """
    texts = with_normalized_text(current.where("review_id IS NOT NULL AND review_text IS NOT NULL")
                                 .select("review_id", "review_rating", "review_text"), "review_text", "norm_text")
    found = F.regexp_extract_all("norm_text", F.lit(f"({WORD})"), F.lit(1))
    return computed_once(texts, "review_id", "review_rating", found.alias("words"))


def complaint_themes(current: DataFrame, shares_path: str) -> DataFrame:
    """Ten themes of the reviews rated 1 or 2, as the ``weight`` of every word in each ``theme``.

    Each review's share of every theme is written to ``shares_path``.
    """
    spark = current.sparkSession
    ws = new_workspace(spark, "complaints")
    complaints = review_words(current.where(F.col("review_rating").isin(1, 2)))
    # Numbers given to rows hold only once the rows are stored.
    numbered = complaints.select(F.monotonically_increasing_id().alias("text"), "review_id", "words")
    numbered = scan(spark, write_new(numbered, f"{ws}/reviews"), schema=numbered.schema)
    words = numbered.select("text", F.explode("words").alias("word")).groupBy("text", "word").count()
    weights, shares = learn_themes(words)
    write_new(numbered.select("text", "review_id").join(shares, "text").drop("text"), shares_path)
    return weights.select(F.posexplode("weights").alias("place", "weight"), "word").select(
        (F.col("place") + 1).alias("theme"), "word", "weight")


def phrase_counts(current: DataFrame, words: int = 3) -> DataFrame:
    """Per phrase of consecutive words: distinct reviews rated 1 or 2 and rated 4 or 5 that hold it.

    Case, punctuation, white space and accent encoding do not matter. Phrases are first grouped
    with their review, so a phrase in very many reviews is combined before it is gathered.
    """
    low, high = F.col("review_rating").isin(1, 2), F.col("review_rating").isin(4, 5)
    split = review_words(current.where(low | high)).select("review_id", low.alias("low"), high.alias("high"), "words")
    starts = F.sequence(F.lit(1), F.size("words") - (words - 1))
    phrases = F.transform(starts, lambda at: F.array_join(F.slice("words", at, words), " "))
    held = (split.where(F.size("words") >= words)
            .select("review_id", "low", "high", F.explode(phrases).alias("phrase"))
            .groupBy("phrase", "review_id").agg(F.max("low").alias("low"), F.max("high").alias("high")))
    return held.groupBy("phrase").agg(F.count_if("low").alias("low_reviews"),
                                      F.count_if("high").alias("high_reviews"))


# Queries over a folder of tables ------------------------------------------------------------

def release_rating_change_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating of each app release and its change from the release before."""
    return release_ratings(review_messages(spark, tables_dir))


def complaint_phrases_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-word phrases in low-rated and high-rated current reviews."""
    return phrase_counts(load_table(spark, tables_dir, "review_current"))


def complaint_themes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Themes that recur in low-rated current reviews."""
    return complaint_themes(load_table(spark, tables_dir, "review_current"), f"{new_workspace(spark, 'themes')}/shares")
