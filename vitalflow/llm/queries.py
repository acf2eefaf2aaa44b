"""The operators of this subpackage over the tables ``documents``, ``labels``, ``embeddings`` and ``pages``.

Each function takes the session and the folder of the tables, reads whole tables, and
returns one row per document or search result. Long results, such as token ids or the kept
text, are given as counts and digests.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.functions.evaluation import once
from vitalflow.llm import byte_bpe, counterfactual_toxicity, pairwise_quality, ppm_scoring, quality_rules, rotated_codes, shingle_join, source_mix, substring_dedup, token_counts, unigram_scoring, url_models, vector_codes, whitening
from vitalflow.llm.labelled_rows import fold
from vitalflow.llm.shared_tables import written
from vitalflow.llm.vectors import complete


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def adaptive_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    judged = quality_rules.verdicts(_table(spark, sf_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def pairwise_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A learned quality score for every document; a quarter of the ids is held out of learning."""
    docs, held_out = _table(spark, sf_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    return pairwise_quality.score_quality(docs.select("doc_id", "text", held_out.alias("held_out")), _table(spark, sf_dir, "labels"), ~F.col("held_out"))


def bpe_round_trip(spark: SparkSession, sf_dir: str, ranks: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Token ids of every whole text and the bytes they decode to, as counts and digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], ranks)
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    tokens = once(docs, byte_bpe.round_trip(spark, F.col("text"), path), "tokens").select("doc_id", "tokens.*")
    digest = lambda column: F.sha2(column, 256)
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), digest(F.col("ids")).alias("ids_sha256"), digest(F.col("raw")).alias("decoded_sha256"))


def merged_token_counts(spark: SparkSession, sf_dir: str, tokenizer: str = "byte_bpe_50k.json", limit: int = 1024) -> DataFrame:
    """Tokens of every whole text, and whether they pass a context window of ``limit``."""
    counts = token_counts.count_tokens(spark, F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = _table(spark, sf_dir, "documents").select("doc_id", n_bytes.alias("n_bytes"), counts.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def source_mix_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of the sources at weights 5, 2, 1 takes of every document."""
    return source_mix.document_copies(_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A learned toxicity score for every document; a third of the ids is held out of learning."""
    docs, held_out = _table(spark, sf_dir, "documents"), fold(F.col("doc_id"), 3) == 1
    model = counterfactual_toxicity.fit(docs.where(~held_out), _table(spark, sf_dir, "labels"))
    return counterfactual_toxicity.score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-context and unigram scores of every document; a seventh of the ids is held out of learning."""
    docs, held_out = _table(spark, sf_dir, "documents").select("doc_id", "text"), fold(F.col("doc_id"), 7) == 2
    training = docs.where(~held_out)
    trie = ppm_scoring.learn(training)
    scanned = ppm_scoring.scan_texts(docs.withColumn("held_out", held_out), trie)
    return ppm_scoring.complete_scores(unigram_scoring.unigram_scores(scanned, training), trie)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, sf_dir, "embeddings")
    return rotated_codes.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is left without the passages of earlier ones."""
    kept = substring_dedup.drop_repeats(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of distinct word shingles of every document and the group of similar ones it is in."""
    return shingle_join.similarity_classes(_table(spark, sf_dir, "documents"))


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every complete vector as four bytes, what that loses, and what it loses by label."""
    vectors = _table(spark, sf_dir, "embeddings").where(complete(F.col("embedding")))
    books = vector_codes.fit(vectors)
    if not books:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = written(vectors.select("vec_id", "label", vector_codes.encode(F.col("embedding"), books).alias("coded")).select("vec_id", "label", "coded.*"), "vector-codes")
    losses = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    entries = ",".join(str(x) for book in books for x in book.ravel())
    return coded.join(losses, F.col("label").eqNullSafe(F.col("of_label")), "left").select("vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str, components: int = 32) -> DataFrame:
    """Every complete vector, as whole 64ths, on its 32 main components, each scaled to variance 1."""
    vectors = _table(spark, sf_dir, "embeddings").where(complete(F.col("embedding")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = vectors.select("vec_id", whole.alias("whole"))
    model = whitening.fit(vectors.select("whole"), components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    changed = once(vectors, whitening.whitened(F.col("whole"), model), "w")
    explained = F.array(*map(F.lit, map(float, model.variances / model.total_variance)))
    found = changed.select("vec_id", F.col("w.deviation").alias("deviation"), F.posexplode("w.components").alias("place", "whitened"))
    return found.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(whitening.identity_error(vectors.select("whole"), model)).alias("identity_error"))


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict for the URL of every page."""
    return url_models.judge(_table(spark, sf_dir, "pages").select("page_id", "url"))
