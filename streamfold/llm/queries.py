"""The operators applied to whole tables: each function takes (spark, tables_dir).

Classifiers learn from labelled rows of the same tables, apart from a fold of documents held out
by a hash of their id; every document gets a score, and ``held_out`` says which scores are fair.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.bpe import encode_and_decode_column
from streamfold.llm.chat import perspectives
from streamfold.llm.exact_dedup import mark_exact_copies
from streamfold.llm.html_text import main_text_column, trained_labeller
from streamfold.llm.language import LanguageModel, language_column, train_languages
from streamfold.llm.nearest import exact_top_k
from streamfold.llm.packing import pack_pieces
from streamfold.llm.quality import quality_column, train_quality
from streamfold.llm.repetition import repetition_column
from streamfold.llm.samples import id_remainder, labelled_texts
from streamfold.llm.scratch import stored
from streamfold.llm.shards import assign_shards
from streamfold.llm.simhash import near_duplicate_groups
from streamfold.llm.token_ids import token_pieces_column
from streamfold.llm.toxicity import toxicity_column, train_toxicity

SEQUENCE_TOKENS = 2048
QUALITY_THRESHOLD = 0.7
SHARDS = 40
#: Bytes that storing a document takes beside its text.
RECORD_BYTES = 16
#: Most labelled documents of one class that a classifier learns from.
TOXICITY_SAMPLE = 4000
QUALITY_SAMPLE = 2000
LANGUAGE_SAMPLE = 300


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; documents whose id hashes to 0 modulo 5 are held out."""
    docs, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    learned = id_remainder("doc_id", 5) != 0
    sample = labelled_texts(labels.where(learned), docs, "doc_id", "text", "toxic", TOXICITY_SAMPLE)
    languages = labelled_texts(docs.where(learned), docs, "doc_id", "text", "lang", LANGUAGE_SAMPLE)
    score = toxicity_column(train_toxicity(sample, languages))
    return (docs.select("doc_id", (~learned).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def language_model(docs: DataFrame) -> LanguageModel:
    """Learned from documents with a language whose id does not hash to 2 modulo 4."""
    known = docs.where(id_remainder("doc_id", 4) != 2)
    return train_languages(labelled_texts(known, docs, "doc_id", "text", "lang", LANGUAGE_SAMPLE))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, with the share of its letters and the spans of each language."""
    docs = table(spark, tables_dir, "documents")
    found = language_column(language_model(docs))(F.col("text"))
    return (docs.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"),
                        found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                    F.col("found.score").alias("score"), F.col("found.spans").alias("spans")))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of its equal texts stays."""
    return (mark_exact_copies(table(spark, tables_dir, "documents"))
            .select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all the others."""
    vectors = table(spark, tables_dir, "embeddings")
    found = exact_top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return (near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=3, radius=3)
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                    "component_id"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as training text from the view of each of its speakers."""
    return perspectives(table(spark, tables_dir, "conversations"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    extract = main_text_column(trained_labeller())
    return (table(spark, tables_dir, "pages")
            .select("page_id", "url", extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def packed_documents(docs: DataFrame) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    cut = token_pieces_column(tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    pieces = (docs.select("doc_id", F.explode(cut(F.col("text"))).alias("cut"))
              .select("doc_id", "cut.piece", "cut.start", "cut.length",
                      F.col("cut.crc32").alias("ids_crc32")))
    return pack_pieces(stored(pieces, "pieces"), capacity=SEQUENCE_TOKENS)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few training sequences as the search finds."""
    return packed_documents(table(spark, tables_dir, "documents"))


def quality_weights(spark: SparkSession, tables_dir: str, docs: DataFrame):
    """Learned from labelled documents whose id does not hash to 2 modulo 4."""
    labels = table(spark, tables_dir, "labels").where(id_remainder("doc_id", 4) != 2)
    return train_quality(labelled_texts(labels, docs, "doc_id", "text", "quality", QUALITY_SAMPLE))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; documents whose id hashes to 2 modulo 4 are held out."""
    docs = table(spark, tables_dir, "documents")
    score = quality_column(quality_weights(spark, tables_dir, docs))
    return (docs.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"),
                        score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")))


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    code = encode_and_decode_column(tokenizer_file("word_bpe_49k.json"))
    ids = F.col("coded.ids")
    return (table(spark, tables_dir, "documents")
            .select("doc_id", code(F.col("text")).alias("coded"))
            .select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
                    F.sha2("coded.decoded", 256).alias("decoded_sha256")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 40 equal shards by their id, and where each goes if a shard is added."""
    shards = assign_shards(table(spark, tables_dir, "documents"), [1.0] * SHARDS)
    return shards.select("doc_id", (F.col("size") + RECORD_BYTES).alias("size"), "text_crc32",
                         F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def repetition_report(docs: DataFrame) -> DataFrame:
    """For every document its repeated passages: how many, the most repetitive one, and digests.

    ``runs_sha256`` covers all passages, ``collapsed_sha256`` the text with each cut down to its
    phrase. The most repetitive passage has the most periods; the first of equals is taken.
    """
    def more_repetitive(best, run):
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]),
                      run).otherwise(best)

    run_type = "struct<start: bigint, length: bigint, period: bigint>"
    lines = F.transform("found.runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (docs.select("doc_id", repetition_column()(F.col("text")).alias("found"))
            .withColumn("best", F.aggregate("found.runs", F.lit(None).cast(run_type), more_repetitive))
            .select("doc_id", F.size("found.runs").cast("long").alias("n_runs"),
                    "best.start", "best.length", "best.period",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("found.collapsed", 256).alias("collapsed_sha256")))
