"""Each operator of this package as a job over the tables of one folder.

The jobs read ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text)
and ``labels`` (doc_id, quality, toxic).  Jobs that need a vocabulary take the folder of public
tokenizer files as an argument, by default the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import (
    bpe, decontamination, jaccard_join, line_dedup, packing, periodic_runs, personal_data, quality_classifier, quality_rules, secret_scan, sharding, source_divergence,
    toxicity,
)
from caseflow.llm.labelled import labelled_sample
from caseflow.llm.text import read_table, text_udf


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the text decoded from them."""
    definition = bpe.read_vocabulary(tokenizer_file("word_bpe_49k.json", tokenizers))

    def digests(texts: pa.Array) -> pa.Array:
        codec = bpe.codec(definition)
        rows = []
        for text in texts:
            ids = codec.encode(text.as_py() or "")
            rows.append((len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
        columns = list(zip(*rows)) or [[], [], []]
        kinds = (pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["n_tokens", "ids_sha256", "decoded_sha256"])

    made = text_udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")("text")
    return read_table(spark, root, "documents").select("doc_id", made.alias("d")).select("doc_id", "d.*")


def stratified_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of equal row counts and equal mixture of sources."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    crc = F.crc32(F.coalesce("text", F.lit("")))
    rows = read_table(spark, root, "documents").select("doc_id", "source", size.alias("size"), crc.alias("text_crc32"))
    placed = sharding.interleaved_shards(rows, "source", 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _scores(docs: DataFrame, score: Column, held_out: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic.  A fifth of the labels is held out for evaluation."""
    docs, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    model = toxicity.fit(*labelled_sample(docs, labels.where(_fold(5) != 0), "toxic", toxicity.DOCS_PER_LABEL))
    return _scores(docs, toxicity.toxicity("text", model), _fold(5) == 0, 0.5)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words inside spans of ten words that it shares with benchmark items."""
    report = decontamination.contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", "n_items", F.sha2("items", 256).alias("items_sha256"), "contaminated")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: entities by format, and identifiers found by their context."""
    report = personal_data.personal_data_report(read_table(spark, root, "documents"))
    return report.select("doc_id", *[f"n_{k}" for k in personal_data.KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets, and weak credential parts where complementary parts stand together."""
    report = secret_scan.secret_report(read_table(spark, root, "documents"))
    return report.select("doc_id", *[f"n_{k}" for k in secret_scan.BASE_KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of good quality.  A quarter of the labels is held out for evaluation."""
    docs, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    texts, label, weight = labelled_sample(docs, labels.where(_fold(4) != 2), "quality")
    model = quality_classifier.fit(quality_classifier.statistics(texts), label, weight)
    return _scores(docs, quality_classifier.quality("text", model), _fold(4) == 2, 0.7)


def site_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the boilerplate lines of its source."""
    return line_dedup.without_boilerplate(read_table(spark, root, "documents")).select("doc_id", "source", "text")


def similar_document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near copies and its number of documents at least 0.8 similar."""
    return jaccard_join.similar_documents(read_table(spark, root, "documents")).select("doc_id", "class_id", "n_links")


def quality_verdicts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's repetition counts, token figures and whether it passes the quality rules."""
    report = quality_rules.quality_report(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return report.select(*first, *[c for c in report.columns if c not in first])


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Every document's passages that repeat back to back: their number, the strongest, and digests of all of them and of the text without them."""
    report = periodic_runs.repetition_report(docs).withColumn("top", periodic_runs.strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return report.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def packed_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces with their places in training sequences of at most 1024 tokens."""
    pieces = packing.document_pieces(read_table(spark, root, "documents"), tokenizers or os.environ["TOKENIZER_DIR"])
    return packing.pack(pieces)


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's wording is from every other source of its language, and its 200 most typical terms."""
    return source_divergence.divergence_report(read_table(spark, root, "documents"))
