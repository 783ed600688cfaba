"""Predefined queries over the corpus tables. Each runs one operator on a full table and summarizes its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
)

from barmill.llm import (
    bpe,
    exact_copies,
    jaccard_join,
    language,
    licenses,
    packing,
    repeated_passages,
    warc,
)
from barmill.llm.chat_layouts import normalize_turns
from barmill.llm.chat_template import (
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from barmill.llm.rows import row_key
from barmill.llm.similar_vectors import find_similar_vectors
from barmill.llm.tables import load
from barmill.llm.tokens import ID_TYPE, tokenize
from barmill.sources.scratch import create_scratch_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1


def conversation_digests(records: DataFrame) -> DataFrame:
    """Format chat records of any layout, then hash the turns and training text parsed from the formatted output."""
    formatted = col("formatted")
    parts = format_conversations(normalize_turns(records)).withColumns(
        {
            "turns": parse_turns(formatted),
            "trained": array_join(
                extract_masked_texts(formatted, col("loss_mask")), ""
            ),
        }
    )
    transcript_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    # Hash unsplit conversations before the shuffle. A SHA-256 cannot be derived from the hashes of its parts,
    # so the text of a split conversation has to be shuffled and concatenated first.
    pre_shuffle_sql = f"IF(is_whole, sha2({transcript_sql}, 256), {transcript_sql}) AS said, IF(is_whole, sha2(trained, 256), trained) AS trained"
    conversations = parts.groupBy("conv_id", "is_whole").agg(
        expr(
            f"sort_array(collect_list(struct(part IS NULL, part, {pre_shuffle_sql}))) AS parts"
        ),
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("trained")).alias("loss_chars"),
        F.sum(length(formatted)).alias("formatted_chars"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "IF(is_whole, parts[0].said, sha2(array_join(parts.said, ''), 256)) AS turns_sha256",
        "loss_chars",
        "IF(is_whole, parts[0].trained, sha2(array_join(parts.trained, ''), 256)) AS loss_sha256",
        "formatted_chars",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id of its canonical copy and the hash of its normalized text."""
    docs = load(spark, data_dir, "documents")
    digest = sha2(exact_copies.normalize_whitespace(col("text")), 256).alias(
        "text_sha256"
    )
    dedup_results = exact_copies.find_exact_duplicates(docs).join(
        docs.select(row_key(), digest).distinct(), "key"
    )
    rows = dedup_results.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    return rows.selectExpr(
        "doc_id", "keep_id", "group_size", "kept AND repeat = 1 AS kept", "text_sha256"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining bytes."""
    stripped = repeated_passages.strip_repeated_bytes(
        load(spark, data_dir, "documents").select("doc_id", "text"), window=200
    )
    return stripped.withColumn(
        "n_bytes", coalesce(octet_length("text").cast("long"), lit(0))
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS LONG) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license phrases and signatures found in each document."""
    return licenses.scan_licenses(
        load(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text", "detections")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a quarter of the documents held out."""
    docs = load(spark, data_dir, "documents")
    docs = docs.selectExpr(
        "doc_id", "text", "lang", "crc32(CAST(doc_id AS STRING)) % 4 <=> 2 AS held_out"
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.detect_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating large payloads, and read the records back."""
    archive_dir = create_scratch_dir(spark, "archives")
    records = warc.read_records(
        warc.write_archives(load(spark, data_dir, "pages"), archive_dir), archive_dir
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    encoded = tokenize(load(spark, data_dir, "documents"), WORD_VOCABULARY)
    pieces = packing.split_into_pieces(encoded, SEQUENCE_TOKENS, END_ID)
    checksummed = pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches at a cosine threshold of 0.93, and its group's representative."""
    return find_similar_vectors(load(spark, data_dir, "embeddings"), threshold=0.93)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and hash of each document's byte-level tokens, and the hash of the decoded text."""
    return bpe.round_trip(
        load(spark, data_dir, "documents"), BYTE_VOCABULARY
    ).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component (Jaccard threshold 0.85, 4-word shingles)."""
    groups = jaccard_join.find_near_duplicates(
        load(spark, data_dir, "documents"), words=4, threshold=0.85
    )
    rows = groups.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    return rows.select("doc_id", "n_shingles", "component_id")
