"""Jobs that apply the text operators to the tables of a folder.

Each function takes a session and the folder and returns a DataFrame over all
rows of the table.  Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (
    archives,
    bpe_automaton,
    decontamination,
    jaccard_join,
    language_id,
    repeats,
    secrets,
    spot_signatures,
    token_count,
    toxicity,
    url_filter,
)
from riskframe.llm.words import id_remainder
from riskframe.sources.storage import run_folder

#: Reviewed verdicts for parts of the crawl.
URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_hold_out(predictions: DataFrame, divisor: int, remainder: int) -> DataFrame:
    """Put `held_out` after the id: whether the document was kept from training."""
    held_out = id_remainder(F.col("doc_id"), divisor) == remainder
    return predictions.select("doc_id", held_out.alias("held_out"), *predictions.columns[1:])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model that learns from four fifths of the labelled ones."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    training = labels.where(id_remainder(F.col("doc_id"), 5) != 0)
    model = toxicity.fit_toxicity(documents, training)
    return with_hold_out(toxicity.score_toxicity(documents, model), 5, 0)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur elsewhere."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def document_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word n-grams, directly or through others."""
    return jaccard_join.cluster_documents(read_table(spark, folder, "documents"), words=4, percent=85)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with their places."""
    return secrets.scan_secrets(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited form, and how alike they are."""
    found = spot_signatures.fingerprint_documents(read_table(spark, folder, "documents"))
    digest = F.sha2("edited_text", 256).alias("edited_sha256")
    return found.select("doc_id", "n_chars", digest, *found.columns[3:])


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's address is allowed or blocked, and by which rule."""
    return url_filter.filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    return bpe_automaton.round_trip(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that learns from three quarters of those with a known one."""
    documents = read_table(spark, folder, "documents")
    model = language_id.fit_languages(documents.where(id_remainder(F.col("doc_id"), 4) != 2))
    return with_hold_out(language_id.identify_languages(documents, model), 4, 2)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items."""
    return decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a training sequence."""
    return token_count.count_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def page_archives(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every crawled page into WARC archives and read all records back."""
    out = run_folder(spark, "page_archives", out_dir)
    index = archives.write_archives(read_table(spark, folder, "pages"), out)
    found = archives.read_archives(index, f"{out}/archives", with_payload=False)
    page = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return found.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
