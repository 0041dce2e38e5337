"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    crc32,
    explode,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from loadloom.llm import chat, exact_dedup, mixing, pii, quotas, simhash, toxicity, warc
from loadloom.llm.embedding_dedup import find_embedding_duplicates
from loadloom.llm.packing import PackingConfig, pack_documents
from loadloom.sources.storage import materialize, create_temp_folder

# Spark config key for the pseudonymisation secret. The default is public and only for demos.
SECRET_CONF_KEY = "spark.loadloom.pii.secret"
DEMO_SECRET = "loadloom-trial"

TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_CONFIG = PackingConfig(end_id=1)

EXACT_COPY_GROUPS_SQL = """
WITH texts AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY text)
"""


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{table_name}.parquet"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id to keep and its normalised text hash."""
    docs = read(spark, data_dir, "documents")
    digest = sha2(exact_dedup.normalise_text(col("text")), 256).alias("text_sha256")
    digests = docs.select("doc_id", exact_dedup.variant_key().alias("variant"), digest)
    join_keys = ["doc_id", "variant"]
    groups = exact_dedup.find_exact_duplicates(docs).join(
        digests.dropDuplicates(join_keys), join_keys
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced, along with the pseudonyms used."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymised = pii.pseudonymise(docs, spark.conf.get(SECRET_CONF_KEY, DEMO_SECRET))
    return pseudonymised.withColumn("n_pseudonyms", size("pseudonyms").cast("long"))


def compute_chat_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.CHATML
) -> DataFrame:
    """Format each conversation, parse it back, and return counts and hashes of the result.

    SHA-256 digests cannot be merged, so multi-part conversations are reassembled before hashing.
    """

    def parse_part(part: Column) -> Column:
        parsed = template.parse(part["formatted"])
        lines = transform(
            parsed, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
        )
        loss = chat.extract_loss_text(part["formatted"], part["loss_spans"], template)
        return struct(
            lines.alias("turns"), loss.alias("loss"), part["formatted"].alias("text")
        )

    parts = chat.format_chats(turns, template)
    multipart_ids = materialize(
        parts.filter("part != 0").selectExpr("conv_id AS long_id").distinct()
    )
    join_cond = col("conv_id").eqNullSafe(col("long_id"))
    part = struct("part", "formatted", "loss_spans")
    conversations = parts.join(multipart_ids, join_cond, "left_anti").select(
        "conv_id", array(part)
    )
    if not multipart_ids.isEmpty():
        grouped = parts.join(multipart_ids, join_cond, "left_semi").groupBy("conv_id")
        conversations = conversations.union(grouped.agg(sort_array(collect_list(part))))
    parsed_parts = explode(array(transform("parts", parse_part))).alias("found")
    return (
        conversations.toDF("conv_id", "parts")
        .select("conv_id", parsed_parts)
        .selectExpr(
            "conv_id",
            "bigint(size(flatten(found.turns))) AS n_turns",
            "sha2(array_join(flatten(found.turns), ''), 256) AS turns_sha256",
            "bigint(length(array_join(found.loss, ''))) AS loss_chars",
            "sha2(array_join(found.loss, ''), 256) AS loss_sha256",
            "bigint(length(array_join(found.text, ''))) AS formatted_chars",
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a temporary WARC archive and read each one back by URL."""
    pages = read(spark, data_dir, "pages")
    archive_dir = create_temp_folder(spark)
    warc.write_archive(pages, archive_dir)
    return warc.fetch_urls(
        pages.select(warc.target_url().alias("url")), archive_dir
    ).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        *("payload_digest", "record_type", "refers_to", "url"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate component."""
    components = simhash.simhash_components(read(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def plan_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of all words in at most two epochs, with round-robin weights 5, 2, 1."""
    return mixing.mix_sources(
        docs, quotas.round_robin_weights(5, 2, 1), scale=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with its source's size and target."""
    return plan_mix(read(spark, data_dir, "documents")).selectExpr(
        *("doc_id", "size", "source_sizes[0] AS source_size", "targets[0] AS target"),
        *("taken", "copies", "sources[0] AS source"),
    )


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component."""
    return find_embedding_duplicates(read(spark, data_dir, "embeddings"))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """Train the toxicity classifier on the labels in ``data_dir``, excluding the held-out set."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity(read(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read(spark, data_dir, "documents")
    model = train_toxicity_model(spark, data_dir)
    predicted = (
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def pack_into_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return each piece's position and token id checksum."""
    path = posixpath.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    checksum_sql = "crc32(substring(token_ids, 4 * piece.offset + 1, 4 * piece.length))"
    pieces_sql = f"inline(transform(pieces, piece -> struct(piece, {checksum_sql} AS ids_crc32)))"
    exploded = pack_documents(docs, path, PACKING_CONFIG).selectExpr(
        "sequence_id",
        "step_id",
        "epoch",
        "context_size",
        f"{pieces_sql} AS (piece, ids_crc32)",
    )
    return exploded.select(
        *(
            "piece.doc_id",
            "piece.start",
            "piece.length",
            "ids_crc32",
            "piece.doc_tokens",
        ),
        *("sequence_id", "piece.offset", "context_size", "step_id", "epoch"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_into_pieces(read(spark, data_dir, "documents"))
