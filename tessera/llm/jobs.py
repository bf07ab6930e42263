"""Jobs over the ``documents`` table, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, exact_dedup, fingerprints, language_model, line_dedup, packing, personal_data, phrases, quality, secret_scan, similarity_join, toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def span_text(spans: str, kinds: tuple[str, ...] | None = None) -> Column:
    """An array of (kind, start, end) as ``kind:start:end,...``, of the given kinds only."""
    chosen = F.filter(spans, lambda x: x["kind"].isin(*kinds)) if kinds else F.col(spans)
    return F.array_join(F.transform(chosen, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    """How many spans are of one kind, as ``n_<kind>``."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the three basic kinds, their digest and all spans."""
    found = secret_scan.scan_versions(table(spark, data_dir, "documents"), secret_scan.new_ledger(spark))
    base = ("assign", "access", "hex")
    return found.select("doc_id", *(count_kind("findings", kind) for kind in base), F.sha2(span_text("findings", base), 256).alias("base_sha256"), span_text("findings").alias("spans"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to byte-level tokens and decoded again, with digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    both = byte_bpe.decode_documents(byte_bpe.encode_documents(table(spark, data_dir, "documents"), ranks), ranks)
    return both.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out third of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, whose last quarter comes from the next document.

    ``class_id`` is the least doc_id among the document's near duplicates, itself included.
    """
    docs = table(spark, data_dir, "documents")
    both, classes = fingerprints.with_next_document(docs), fingerprints.near_duplicates(docs)
    edited = both.withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "edited", F.expr("concat(left(text, n_chars - n_chars div 4), left(next_text, n_chars div 4))")
    )
    marked = (
        edited.select("id", "n_chars", F.xxhash64("text").alias("text_hash"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "next_fingerprint", fingerprints.fingerprint_column("edited").alias("edited_fingerprint"))
        .select(
            F.col("id").alias("doc_id"), "text_hash", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
            fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
            fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
        )
    )
    in_hex = {name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")}
    return marked.join(classes, "text_hash").drop("text_hash").withColumns(in_hex)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document, the fixed rule on repeats and length, and the verdict by adaptive limits."""
    judged = quality.judge_quality(table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("usual")).alias("kept"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the four basic kinds, their digest and all spans."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents")).withColumnRenamed("spans", "found")
    base = ("email", "ip", "card", "phone")
    return found.select("doc_id", *(count_kind("found", kind) for kind in base), F.sha2(span_text("found", base), 256).alias("base_sha256"), span_text("found").alias("spans"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of documents that share at least 85 % of their four-word shingles."""
    return similarity_join.join_similar(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 chance under a model of nine tenths of the documents, beside smoothed word counts."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = language_model.train_language_model(docs.where(~held_out))
    scored = language_model.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_line_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of lines and the places of those that repeat a line elsewhere."""
    found = line_dedup.repeated_lines(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", F.size("repeated").cast("long").alias("n_repeated"), F.array_sort(F.transform("repeated", lambda x: x["at"])).alias("repeated"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all whose text is the same but for white space."""
    found = exact_dedup.find_copies(table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than apart."""
    return phrases.mine_phrases(table(spark, data_dir, "documents"))
