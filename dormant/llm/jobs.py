"""The corpus jobs as functions of a session and the folder that holds their tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormant.llm.byte_pairs import encode_and_decode
from dormant.llm.class_model import score_texts
from dormant.llm.exact_dedup import exact_copies
from dormant.llm.nearest import nearest
from dormant.llm.packing import pack_documents
from dormant.llm.page_text import page_texts
from dormant.llm.ranked_search import search
from dormant.llm.resampling import resample
from dormant.llm.secrets import RANDOM, find_secrets
from dormant.llm.shingle_join import near_copies
from dormant.llm.storage import new_folder
from dormant.llm.token_files import read_token_files, write_token_files
from dormant.llm.tokenizing import tokenizer_file
from dormant.llm.toxicity import fit_toxicity, labelled_sample, toxicity
from dormant.llm.url_filter import Rule, fit_urls, judge_urls

BYTE_TOKENIZER, WORD_TOKENIZER = "byte_bpe_50k.json", "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_ID = 2

URL_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and read back each one's place and a checksum of its ids."""
    path = new_folder(spark, "token_files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file(BYTE_TOKENIZER), END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(table(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page's address.

    An address ends in the id of the document that the page shows, so the
    quality labels of documents label addresses.
    """
    pages = table(spark, folder, "pages")
    shown = F.regexp_extract("url", r"/(\d{1,18})(?:\.html)?/?(?:[?#].*)?$", 1)
    labels = table(spark, folder, "labels").select("doc_id", (F.col("quality") == 0).alias("blocked"))
    labelled = pages.select("url", F.nullif(shown, F.lit("")).cast("long").alias("doc_id"))
    return judge_urls(pages, URL_RULES, fit_urls(labelled.join(labels, "doc_id")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of its exact copies."""
    return exact_copies(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its class of near copies and how many others it is linked to."""
    return near_copies(table(spark, folder, "documents"))


def class_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a class model learned from six of seven folds."""
    return score_texts(table(spark, folder, "documents"), fold(7) != 2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels of four of five folds."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(labelled_sample(docs, table(spark, folder, "labels"), fold(5) != 0))
    scored = docs.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every vector whose id is divisible by 20."""
    return nearest(table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; checksums of its ids and of the text they give back."""
    coded = encode_and_decode(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every document for resembling the benchmark, and the tenth of them that is drawn."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a checksum of those found by pattern, and the places of all."""
    found = find_secrets(table(spark, folder, "documents"), tokenizer_file(BYTE_RANKS))
    count = lambda kind: F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")
    by_pattern = listed(F.filter("spans", lambda span: span.kind != RANDOM))
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(by_pattern, 256).alias("base_sha256"), listed("spans").alias("spans"))
