"""The corpus operators applied to whole tables stored under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partline.llm import secrets
from partline.llm.alignment import ByteTokens, PieceTokens, align_texts, count_links
from partline.llm.bpe import Vocabulary, decode_ids, encode_texts
from partline.llm.decontamination import find_leaks
from partline.llm.grades import fit_grades, grade_documents
from partline.llm.hard_negatives import mine_hard_negatives
from partline.llm.licenses import scan_licenses
from partline.llm.line_dedup import dedup_lines
from partline.llm.links import store
from partline.llm.near_duplicates import near_duplicates
from partline.llm.pieces import PieceModel, decode_pieces, encode_pieces
from partline.llm.repetition import repetition_rules
from partline.llm.sharding import balanced_shards
from partline.llm.url_filter import filter_urls, fit_url_model, labelled_urls


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(folder: str | None = None) -> Vocabulary:
    """The 50k byte-level vocabulary in ``folder``, by default ``$TOKENIZER_DIR``."""
    return Vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def piece_model_path(folder: str | None = None) -> str:
    """The 32k piece model in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(_read(spark, root, "documents"), shingle_words=2)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without lines that resemble an earlier one."""
    return dedup_lines(_read(spark, root, "documents")).select("doc_id", "text", "lines_removed")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(_read(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digests of every document's tokens, and of their decoding."""
    words = vocabulary()
    decoded = decode_ids(encode_texts(_read(spark, root, "documents"), words), words)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the place."""
    return find_leaks(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def repetition_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    return repetition_rules(_read(spark, root, "documents").select("doc_id", "text")).select("doc_id", "repetition.*")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the basic kinds and all spans."""
    found = secrets.find_secrets(_read(spark, root, "documents"))
    basic = [rule.kind for rule in secrets.BASE_RULES]

    def of(kinds: list[str]) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *[F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in basic],
        F.sha2(joined(of(basic)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good.  Documents
    more likely good than not are kept."""
    docs = _read(spark, root, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = fit_grades(docs, _read(spark, root, "labels").withColumn("grade", grade))
    return grade_documents(docs, model).withColumn("kept", F.col("best_chance") >= 0.5)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict for every stored page's URL."""
    return filter_urls(_read(spark, root, "pages"), fit_url_model(labelled_urls(spark)))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    return balanced_shards(_read(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary meet in every
    document, and how usual its linked ids are in all documents."""
    aligned = align_texts(_read(spark, root, "documents"), ByteTokens(vocabulary()), PieceTokens(piece_model_path()))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return count_links(store(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment"))


def piece_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digests of every document's pieces, and of their decoding."""
    model = PieceModel(piece_model_path())
    decoded = decode_pieces(encode_pieces(_read(spark, root, "documents"), model), model)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of other labels that score nearly as high as the positives of
    every hundredth vector.  The label of every seventh is changed first, so
    that similar vectors with another label exist."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(_read(spark, root, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)
