"""From raw documents to training sequences, in stages that each read what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jobs, line_dedup, packing, secret_scan, similarity_join, toxicity
from tessera.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones, doesn't find toxic."""
    model = toxicity.fit_toxicity(docs, jobs.table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model, output="__toxicity").where(F.col("__toxicity") < 0.7).drop("__toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat a line of an earlier document; those left without a word go."""
    return with_length(line_dedup.drop_repeated_lines(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the least id, of each group with nearly the same five-word shingles.

    Documents are told apart by id and text, so an id that is missing or
    repeated loses no text; of rows equal in both one stays. Documents without words all stay.
    """
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    found = similarity_join.join_similar(rows, percent=80, words=5, id_column="__row").where("n_shingles > 0")
    groups = found.groupBy("__row").agg(F.min("component_id").alias("group"), F.count("*").alias("copies"))
    named = rows.select("__row", "doc_id").distinct().join(groups, "__row")
    first = named.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"].alias("first"), F.sum("copies").alias("n")).where("n > 1")
    decided = stored(groups.join(first, "group").select("__row", (F.col("__row") == F.col("first")).alias("__stays")), "similar-groups")
    alone = rows.join(decided, "__row", "left_anti")
    chosen = rows.join(decided.where("__stays"), "__row", "left_semi").dropDuplicates(["__row"])
    return alone.union(chosen).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every credential replaced by a mark; findings belong to a text, whatever its id."""
    found = secret_scan.scan_versions(docs, secret_scan.new_ledger(spark)).where(F.size("findings") > 0)
    spans = found.select(F.col("blob").alias("__blob"), F.col("findings").alias("__findings")).dropDuplicates(["__blob"])
    redact = F.udf(secret_scan.redact, "string", useArrow=True)
    joined = docs.withColumn("__blob", F.unhex(F.sha2("text", 256))).join(spans, "__blob", "left")
    return with_length(joined.withColumn("text", redact("text", "__findings")).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, laid out in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, where it has that column, brought up to date with its text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("similarity join", keep_one_of_similar),
    ("secret scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each result stored before the next stage reads it."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
