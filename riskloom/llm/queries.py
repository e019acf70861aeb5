"""Predefined corpus jobs with the signature ``job(spark, data_dir)``. Large values are reported as digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2, size

from riskloom.llm import secret_scan
from riskloom.llm.byte_bpe import BytePairCodec, encode_texts
from riskloom.llm.columns import format_spans
from riskloom.llm.fingerprints import fingerprint_documents
from riskloom.llm.near_duplicates import cluster_near_duplicates
from riskloom.llm.packing import split_into_pieces, pack_pieces
from riskloom.llm.personal_data import PATTERN_KINDS, SpanTagger, find_personal_data
from riskloom.llm.personal_data_examples import create_examples_df
from riskloom.llm.quality_model import QualityModel
from riskloom.llm.quality_rules import (
    MINIMAL,
    STANDARD,
    rule_ablations,
    build_rule_ledger,
)
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.llm.tokenizing import Vocabulary, tokenizer_file
from riskloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from riskloom.sources.tables import load, save_parquet
from riskloom.sources.workspace import new_workspace

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Words that mark a URL as gambling, adult, drug or advertising spam.
SPAM_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "ads",
    "spam",
)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, then read them to report each document's offset and checksum."""
    output_dir = new_workspace(spark, "token-files")
    vocabulary = Vocabulary(tokenizer_file("word_bpe_49k.json"))
    write_token_files(
        load(spark, data_dir, "documents"), output_dir, vocabulary, end_id=2
    )
    return read_token_files(output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = cluster_near_duplicates(load(spark, data_dir, "documents"))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded text."""
    codec = BytePairCodec.from_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    round_tripped = encode_texts(
        load(spark, data_dir, "documents"), codec, round_trip=True
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return round_tripped.select("doc_id", "n_tokens", *digests)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences, and return each piece's position and token id checksum."""
    vocabulary = Vocabulary(tokenizer_file("byte_bpe_50k.json"))
    pieces = split_into_pieces(load(spark, data_dir, "documents"), vocabulary, end_id=0)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using regex patterns and a tagger trained on the built-in examples."""
    tagger = SpanTagger.fit(create_examples_df(spark))
    spans = col("spans")
    pattern_spans = F.filter(spans, lambda span: span.by_pattern)
    report_columns = _span_report_columns(
        spans, [*PATTERN_KINDS, *tagger.kinds], pattern_spans, PATTERN_KINDS
    )
    return find_personal_data(load(spark, data_dir, "documents"), tagger).select(
        "doc_id", *report_columns
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. URL templates learn their labels from the rules, falling back to spam keywords."""
    is_spam = col("url").rlike(f"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])")
    return classify_urls(load(spark, data_dir, "pages"), URL_RULES, bad=is_spam)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document fingerprints that can be stored and compared against a later crawl."""
    return fingerprint_documents(load(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, treating each source as an owner and each document as a repository."""
    scanned = secret_scan.scan_secrets(
        load(spark, data_dir, "documents"), "source", "doc_id"
    )
    secrets = col("secrets")
    certain_secrets = F.filter(
        secrets, lambda secret: secret.kind.isin(*secret_scan.CERTAIN_KINDS)
    )
    return scanned.select(
        "doc_id",
        *_span_report_columns(
            secrets, secret_scan.KINDS, certain_secrets, secret_scan.CERTAIN_KINDS
        ),
        _count_occurrences(secrets.verdict, secret_scan.LIVE),
        _count_occurrences(secrets.verdict, secret_scan.EXAMPLE),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and its verdicts under the minimal and standard policies."""
    return _materialize_ledger(spark, data_dir).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~MINIMAL.keeps()).alias("base_failed"),
        STANDARD.keeps().alias("kept"),
        "failure_bits",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional documents and words each policy would keep without each of its rules."""
    return rule_ablations(_materialize_ledger(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. A third of the ids are held out from training."""
    docs = load(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = QualityModel.fit(docs, load(spark, data_dir, "labels").where(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _materialize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return save_parquet(
        build_rule_ledger(load(spark, data_dir, "documents")),
        new_workspace(spark, "rule-ledger"),
    )


def _span_report_columns(
    spans: Column, kinds: Sequence[str], base_spans: Column, base_kinds: Sequence[str]
) -> list[Column]:
    """Return per-kind counts and a digest of the pattern-matched ``base_spans``, plus all spans as text."""
    return [
        *(_count_occurrences(base_spans.kind, kind) for kind in base_kinds),
        sha2(format_spans(base_spans, kinds), 256).alias("base_sha256"),
        format_spans(spans, kinds).alias("spans"),
    ]


def _count_occurrences(values: Column, target: str) -> Column:
    return (
        size(F.filter(values, lambda value: value == target))
        .cast("long")
        .alias(f"n_{target}")
    )
