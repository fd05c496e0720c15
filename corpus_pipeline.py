"""From raw documents to packed training sequences, one stored stage after the other.

Each stage gets what its predecessor kept and drops whole documents only, with all their columns
as they came; the last stage turns the rest into token pieces with their places in sequences.
Null texts count as empty, and an empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm import queries
from streamfold.llm.exact_dedup import drop_exact_copies
from streamfold.llm.language import UNDETERMINED, language_column
from streamfold.llm.quality import quality_column
from streamfold.llm.scratch import stored
from streamfold.llm.simhash import drop_near_copies

#: A document in which no language labels at least this share of the letters is rejected.
LEAST_LANGUAGE_SHARE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score at least the quality threshold; an empty text gets the score of no words."""
    score = quality_column(queries.quality_weights(spark, tables_dir, docs))
    return docs.where(score(F.col("text")) >= queries.QUALITY_THRESHOLD)


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents mostly in one language; those without letters or with a mixture go.

    At equal shares the first language by name counts, which is still half of the letters.
    """
    found = language_column(queries.language_model(docs))(F.col("text"))
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= LEAST_LANGUAGE_SHARE))


def keep_one_of_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, but for white space, the one with the smallest id.

    Of rows that repeat both id and text one stays; a null id comes after all others.
    """
    return drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id; a null id comes last.

    Texts without a word are near copies of one another. Of rows that repeat id and text one stays.
    """
    return drop_near_copies(docs, shingle_words=3, radius=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents as token pieces in sequences; an empty text is a piece of its end token only."""
    return queries.packed_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_language),
    ("exact copies", keep_one_of_exact_copies),
    ("near copies", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each is stored before the next begins."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
