"""Queries that run each corpus operator with production settings on a full table under `root`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from landfall.llm.corpus import read_table
from landfall.llm.embeddings import group_similar_embeddings
from landfall.llm.html_text import extract_text
from landfall.llm.kneser_ney import score_texts, train_language_model
from landfall.llm.licences import scan_licences
from landfall.llm.packing import pack_pieces
from landfall.llm.quality import evaluate_documents
from landfall.llm.secrets import BASE_KINDS, find_secrets
from landfall.llm.segmentations import sample_encodings
from landfall.llm.simhash import group_by_simhash
from landfall.llm.token_pieces import tokenize_and_chunk
from landfall.llm.tokenizer_files import tokenizer_path
from landfall.llm.warc_reader import read_warc, resolve_revisits
from landfall.llm.warc_writer import PAGE_ID_FIELD, payload_digest, write_warc
from landfall.storage.scratch import Scratch, materialize

SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
SAMPLING_TOKENIZER = "piece_bpe_32k.model"


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents by the SimHash of their three-word shingles, within Hamming distance 3."""
    return group_by_simhash(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC, read them back and return each page's record metadata.

    Size and digest are computed from the payload read back; a revisit record uses the payload of
    the response it refers to. The archives are deleted once the metadata is materialized.
    """
    with Scratch(spark) as scratch:
        archive_dir = (scratch.path / "archives").uri
        write_warc(read_table(spark, root, "pages"), archive_dir)
        page_cols = {
            "page_id": col("headers")[PAGE_ID_FIELD.lower()].cast("long"),
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": payload_digest(col("payload")),
        }
        records = read_warc(spark, archive_dir).withColumns(page_cols)
        metadata = materialize(
            records.select(*page_cols, "record_type", "record_id", "refers_to")
        )
    return resolve_revisits(metadata, list(page_cols)).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Return each vector's links and group within its label, at cosine similarity >= 0.93."""
    return group_similar_embeddings(read_table(spark, root, "embeddings"))


def sampled_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, each with a round-trip check."""
    docs = read_table(spark, root, "documents")
    return sample_encodings(docs, tokenizer_path(SAMPLING_TOKENIZER))


def document_perplexities(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the documents.

    The 10% holdout set is selected by a checksum of the id; rows with a null id are also held out.
    """
    docs = read_table(spark, root, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 10 == 0, lit(True))
    model = train_language_model(
        docs.filter(~held_out), Scratch.until_exit(spark).path.uri
    )
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's licence notices, tags and level of reuse restriction."""
    return scan_licences(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the visible text of every page, preserving its layout."""
    texts = extract_text(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's secrets as counts and as `kind:start:end` spans.

    `base_sha256` is a digest of the spans of the generic kinds. `spans` contains those spans plus
    live credentials in known formats; `live_spans` contains every span classified as live.
    """
    base_names = [kind.name for kind in BASE_KINDS]

    def filter_by(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    reported = F.filter(
        "findings", lambda f: f["kind"].isin(base_names) | (f["verdict"] == "live")
    )
    return find_secrets(read_table(spark, root, "documents")).select(
        "doc_id",
        *(
            size(filter_by("kind", name)).cast("long").alias(f"n_{name}")
            for name in base_names
        ),
        sha2(format_spans(filter_by("kind", *base_names)), 256).alias("base_sha256"),
        format_spans(reported).alias("spans"),
        format_spans(filter_by("verdict", "live")).alias("live_spans"),
        format_spans(filter_by("verdict", "example")).alias("example_spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document and host rules."""
    return evaluate_documents(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all document pieces into 4,096-token sequences and return their positions."""
    return build_packing_manifest(read_table(spark, root, "documents"))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's sequence and offset, with its token ids replaced by their checksum."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_and_chunk(docs, tokenizer, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
