"""The operators applied to whole tables, each as a function of (spark, data_dir)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm import (
    chat_format,
    decontamination,
    language_model,
    near_duplicates,
    packing,
    periodic_runs,
    pseudonyms,
    quality,
    repeats,
    vector_codes,
    warc,
    wordpieces,
)
from smogline.session import scratch_path

#: Spark setting with the secret key of pseudonyms. Set your own: whoever knows it can undo them.
PSEUDONYM_KEY = "spark.smogline.pseudonym.key"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it, with cutoffs by language."""
    return quality.quality_report(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), stratum="lang"
    ).select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "measures"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one already holds, and a digest of the rest."""
    cleaned = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    tenth = F.crc32(F.col("doc_id").cast("string")) % 10
    scored = language_model.score_documents(
        _table(spark, data_dir, "documents"), learns=tenth != 0, deleted=tenth == 1
    )
    return scored.select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def pseudonym_key(spark: SparkSession) -> str:
    """The key set for this session, or a fixed one that only suits trials."""
    return spark.conf.get(PSEUDONYM_KEY, "trial")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by keyed pseudonyms."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives, large equal ones only once, and read back."""
    path = scratch_path(spark, "archives")
    warc.archive_pages(_table(spark, data_dir, "pages"), path)
    return warc.read_pages(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens in training sequences, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"))
    return pieces.select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32")), *("doc_tokens", "sequence_id", "offset")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document, and how many documents it is linked to."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found."""
    hits = decontamination.benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return hits.select(
        *("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items")),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of words and word pieces of every document."""
    return wordpieces.count_pieces(_table(spark, data_dir, "documents"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of eight bytes for every embedding, what it loses, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress(_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.select(
        *("vec_id", vector_codes.hex_code(F.col("entries")).alias("code"), "error", "label_error"),
        F.lit(digest).alias("codebooks_sha256"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations written as training text, then described from what can be read back."""
    path = scratch_path(turns.sparkSession, "conversations")
    chat_format.format_conversations(turns).write.parquet(path)
    written = turns.sparkSession.read.parquet(path)
    ordered = written.repartition("conv_id").sortWithinPartitions("conv_id", *chat_format.turn_order())
    return chat_format.read_turns(ordered).mapInArrow(
        _digest_conversations,
        f"conv_id {written.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long",
    )


_DIGESTS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, whose turns follow each other and needn't fit into memory."""
    open_ = None
    kind = None

    def closed() -> list:
        conv_id, n, turns, chars, learned, written = open_
        return [conv_id, n, turns.hexdigest(), chars, learned.hexdigest(), written]

    def table(rows: list[list]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *map(pa.array, columns[1:])], _DIGESTS)

    for batch in batches:
        kind, done = batch["conv_id"].type, []
        for conv_id, role, said, learned, text in zip(
            *(batch[c].to_pylist() for c in ("conv_id", "role", "said", "learned", "text"))
        ):
            if open_ is None or open_[0] != conv_id:
                if open_:
                    done.append(closed())
                open_ = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            open_[1] += 1
            open_[2].update(f"{role}\n{said}\n".encode())
            open_[3] += len(learned)
            open_[4].update(learned.encode())
            open_[5] += len(text)
        if done:
            yield table(done)
    if open_:
        yield table([closed()])


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of periodic runs in every text, the longest, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    described = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), lines.alias("lines"), "text", "n_words", "n_removed")
    length, period = F.col("longest.length"), -F.col("longest.short")
    return described.select(
        *("doc_id", "n_runs", (-F.col("longest.back")).alias("start"), length.alias("length"), period.alias("period")),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
        *("n_words", "n_removed"),
    )
