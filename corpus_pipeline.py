"""From raw documents to token ids for training, one stage after another.

1. quality rules: documents with too few words, heavy repetition or unusual token figures go;
2. line dedup: boilerplate lines of each source go;
3. near copies: one document of each class of similar documents stays;
4. decontamination: documents that share ten words in a row with a benchmark item go;
5. tokens: the remaining texts are encoded.

Each stage is a function of (spark, docs, sf_dir).  ``docs`` is what the stage before it kept,
``sf_dir`` the folder with the ``benchmark`` table.  ``run`` stores each stage's rows as Parquet in
the shared work folder and continues from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import bpe, decontamination, jaccard_join, line_dedup, quality_rules
from caseflow.llm.queries import tokenizer_file
from caseflow.llm.text import read_table
from caseflow.sources.workspace import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, tokenizer_file("piece_bpe_32k.model"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the boilerplate lines of their source; ``n_chars`` follows the text."""
    cleaned = line_dedup.without_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar documents."""
    return jaccard_join.one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no span with the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id, language, source and token ids."""
    definition = bpe.read_vocabulary(tokenizer_file("word_bpe_49k.json"))
    return docs.select("doc_id", "lang", "source", bpe.token_ids("text", definition).alias("token_ids"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents below ``sf_dir`` that all stages keep."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
