"""Training-text jobs over the tables of a data folder; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.llm.language_id import predict_languages, train_network
from credere.llm.line_dedup import drop_repeated_lines
from credere.llm.mixing import mix_sources
from credere.llm.near_duplicates import near_duplicate_groups as group_near_duplicates
from credere.llm.packing import pack_sequences
from credere.llm.repeated_passages import remove_repeated_passages
from credere.llm.repeated_spans import remove_repeated_spans
from credere.llm.text_quality import judge_texts
from credere.llm.token_alignment import align_tokenizers
from credere.llm.tokens import vocabulary_file
from credere.llm.top_k import top_scores, whole_vectors
from credere.llm.url_filter import url_verdicts
from credere.llm.web_archive import archive_round_trip


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back, with copies stored as revisits.

    Pages carry no capture time, so they count as taken one second apart in order of their id."""
    pages = table(spark, data_dir, "pages")
    taken = F.timestamp_seconds(F.lit(1_700_000_000) + F.coalesce(F.col("page_id") % 10**9, F.lit(0)))
    history = archive_round_trip(pages.withColumn("captured_at", taken))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def lines_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's line counts and the hash of its text after removal of lines held earlier."""
    kept = drop_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a 5:2:1 mix of the sources takes from each document."""
    mix = mix_sources(table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


#: Host, start of the path and verdict of the crawl's URL rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl rules allow each page's URL, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = url_verdicts(table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, each with a checksum of its ids."""
    pieces = pack_sequences(table(spark, data_dir, "documents"), vocabulary_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of each document and whether the quality rules keep it."""
    return judge_texts(table(spark, data_dir, "documents"), vocabulary_file("piece_bpe_32k.model"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones.

    ``held_out`` marks the other fifth by a checksum of ``doc_id``; rows without one belong to it."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    docs = docs.select("doc_id", held_out.alias("held_out"), "text", "lang")
    network = train_network(docs.where(~F.col("held_out")))
    return predict_languages(docs.drop("lang"), network).select("doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return top_scores(whole_vectors(table(spark, data_dir, "embeddings")), F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs overlap by 80 percent or more."""
    return group_near_duplicates(table(spark, data_dir, "documents"), n=2)


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that stand earlier in the corpus."""
    kept = remove_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def texts_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without sequences of 13 words that an earlier document holds."""
    kept = remove_repeated_spans(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level vocabulary and one of pieces line up in each document, and how usual their pairs are."""
    return align_tokenizers(table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
