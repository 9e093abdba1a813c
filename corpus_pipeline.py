"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns what the next one works on; all but the last keep
the columns of the documents table. ``run`` writes each stage's result to the shared folder before the
next one starts, so a lost executor never repeats an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.llm.language_id import predict_languages, rejection_score, train_network
from credere.llm.line_dedup import drop_repeated_lines
from credere.llm.mixing import mixed_documents
from credere.llm.near_duplicates import near_duplicate_groups
from credere.llm.packing import pack_sequences
from credere.llm.storage import written
from credere.llm.tokens import vocabulary_file


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents in one of the languages that the labelled ones are written in.

    Texts without a letter go, and those whose best language has a lower score than any text of a known language
    should have; every fifth labelled document serves to measure that instead of to learn from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    network = train_network(docs.where(~held_out))
    least = rejection_score(docs.where(held_out), network)
    predicted = predict_languages(docs, network)
    return predicted.where((F.col("lang_pred") != "und") & (F.col("score") >= least)).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that a document with a smaller id holds; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Rows without id cannot be told apart and all stay; of rows that share an id, one stays."""
    named = docs.where(F.col("doc_id").isNotNull())
    kept = near_duplicate_groups(named).where("kept").select("doc_id").distinct()
    return named.dropDuplicates(["doc_id"]).join(kept, "doc_id", "left_semi").select(*docs.columns).union(docs.where(F.col("doc_id").isNull()))


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources come to their target weights, in the order of the mix.

    Documents without a word, or without a text, are left out."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of 2048; an empty or NULL text is the end id alone."""
    return pack_sequences(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("mix", weighted_sources),
    ("pack", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
