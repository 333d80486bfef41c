"""Queries that apply the corpus operators to the tables in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.llm.corpus import IS_HOLDOUT, read_corpus_table
from playframe.llm.decontamination import find_contamination
from playframe.llm.embedding_dedup import embedding_groups
from playframe.llm.jaccard import jaccard_groups
from playframe.llm.language import fit_language_model, identify_languages
from playframe.llm.licenses import scan_licenses
from playframe.llm.main_text import extract_main_text, fit_token_weights
from playframe.llm.packing import pack_pieces
from playframe.llm.page_examples import (
    generate_example_pages,
    select_weakly_labelled_pages,
)
from playframe.llm.pii import find_pii, fit_pii_tagger
from playframe.llm.pii_examples import generate_example_sentences
from playframe.llm.pii_patterns import BASE_KINDS
from playframe.llm.quality import fit_quality, score_quality
from playframe.llm.secrets import BASE_DETECTORS, scan_secrets
from playframe.llm.spans import span_summary
from playframe.llm.tokens import tokenize_documents, resolve_tokenizer_path
from playframe.operators.columns import named

MIN_QUALITY = 0.3
TOKENIZER = "word_bpe_49k.json"
EOD_TOKEN_ID = 1
SEQUENCE_LENGTH = 2048


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. Holdout labels are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(docs, training_labels(spark, data_dir))
    return score_quality(docs, model).selectExpr(
        "doc_id",
        f"{IS_HOLDOUT} AS held_out",
        "score",
        f"CAST(score >= {MIN_QUALITY}D AS int) AS predicted",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Holdout documents are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(f"NOT {IS_HOLDOUT}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{IS_HOLDOUT} AS held_out", "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's credentials, with live and example counts. ``source`` is used as the owner."""
    scanned = scan_secrets(read_corpus_table(spark, data_dir, "documents"))
    verdict_counts = {
        f"n_{verdict}": f"CAST(size(filter(secrets, span -> span.verdict = '{verdict}')) AS bigint)"
        for verdict in ("live", "example")
    }
    return scanned.select(
        "doc_id",
        *span_summary("secrets", list(BASE_DETECTORS)),
        *named(**verdict_counts),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's duplicate group and same-label links at a cosine similarity threshold of 0.93."""
    return embedding_groups(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.93
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their most restrictive category and the matching sentences."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "array_join(licenses, ',') AS licenses",
        "license_category",
        "array_join(license_sentences, ',') AS license_sentences",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII detected in each document."""
    tagged = find_pii(
        read_corpus_table(spark, data_dir, "documents"),
        fit_pii_tagger(generate_example_sentences(spark)),
    )
    return tagged.select("doc_id", *span_summary("pii", BASE_KINDS))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    weights = fit_token_weights(
        generate_example_pages(spark), select_weakly_labelled_pages(pages)
    )
    return extract_main_text(pages, weights).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_groups(docs, shingle_words=4, threshold=0.85).drop("text_key")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and whether any has modified values."""
    scanned = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return scanned.select(
        "doc_id",
        *named(
            contaminated="size(leaks) > 0",
            n_items="CAST(size(leaks) AS bigint)",
            item_ids="array_join(leaks.item_id, ',')",
            coverage="coalesce(array_max(transform(leaks, leak -> leak.matched_words / leak.item_words)), 0D)",
            reparameterised="exists(leaks, leak -> leak.changed_slots > 0)",
        ),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels available for training, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(f"NOT {IS_HOLDOUT}")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, replacing each chunk's token ids with a checksum to avoid shuffling them."""
    chunks = tokenize_documents(
        docs, resolve_tokenizer_path(TOKENIZER), EOD_TOKEN_ID, SEQUENCE_LENGTH
    )
    checksums = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksums, SEQUENCE_LENGTH, n_documents=docs.count())
