"""Jobs that apply the corpus operators to the tables ``documents``, ``pages`` and ``labels`` of a data folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from hirelens.llm import byte_pairs, jaccard_join, lexical_search, license_scan, line_labels, mixing, packing, pseudonyms, secret_scan, simhash, token_alignment, url_filter, warc

#: Address prefixes with fixed verdicts: a host, which stands for its subdomains too, and the beginning of a path.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]
#: Session setting with the secret key of pseudonyms, for those that must stay the same over several runs.
PSEUDONYM_KEY = "hirelens.pseudonym.key"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names; the one for packing by default."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document mentions, to decide what a corpus may contain."""
    return license_scan.license_report(table(spark, data_dir, "documents"))


def run_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sets of four-word shingles with a similarity of 0.85 or more."""
    return jaccard_join.similar_groups(table(spark, data_dir, "documents"), n=4, percent=85)


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096."""
    return packing.pack_documents(table(spark, data_dir, "documents"), vocabulary())


def run_warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, store equal ones once, and list the records read back."""
    return warc.archive_pages(table(spark, data_dir, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's address by the fixed rules, else by the unwanted sites found among the pages."""
    pages = table(spark, data_dir, "pages")
    rules = spark.createDataFrame([(entry, verdict, True) for entry, verdict in URL_RULES], "entry string, verdict string, is_rule boolean")
    return url_filter.judge_urls(pages, rules.union(url_filter.unwanted_sites(pages))).select("page_id", "host", "path", "rule", "verdict")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and other secrets in the documents."""
    return secret_scan.secret_report(table(spark, data_dir, "documents"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the documents by simple measures and a line model fitted to the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return line_labels.judge_quality(docs, line_labels.train_on_labels(docs, table(spark, data_dir, "labels")))


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint the documents and check how edits change fingerprints."""
    return simhash.fingerprint_report(table(spark, data_dir, "documents"))


def run_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix_report(table(spark, data_dir, "documents"))


def pseudonym_key(spark: SparkSession) -> str:
    """The session's key; a session without one draws a random key and keeps it."""
    if not spark.conf.get(PSEUDONYM_KEY, None):
        spark.conf.set(PSEUDONYM_KEY, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_KEY)


def run_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with personal numbers, dates and addresses replaced."""
    return pseudonyms.pseudonymize(table(spark, data_dir, "documents"), pseudonym_key(spark))


def run_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the documents with a byte-level vocabulary and decode them again."""
    return byte_pairs.encoding_report(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the documents' tokens in a byte-level and a piece vocabulary correspond."""
    return token_alignment.alignment_report(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def run_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find benchmark passages in the corpus."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
