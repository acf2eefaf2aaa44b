"""From raw documents to the token ids of a training corpus, stage by stage.

Every stage takes the session, the documents its predecessor kept and the folder of the
tables, and returns the documents that go on, with the same columns; the last returns token
ids. Between stages the documents are written as Parquet, so a lost executor costs no more
than the current stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.functions.evaluation import once
from vitalflow.llm import byte_bpe, quality_rules, shingle_join, source_mix, substring_dedup
from vitalflow.llm.shared_tables import stage, written

RANKS = "byte_bpe_multi_50k.tiktoken"


def _stage(build: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that first frees the disk that earlier ones used."""
    @wraps(build)
    def staged(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with stage(docs):
            return build(spark, docs, sf_dir)
    return staged


@_stage
def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules of their language and source reject."""
    return quality_rules.keep_good(docs)


@_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones."""
    return shingle_join.keep_one_of_each(docs)


@_stage
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages of 13 words or more that an earlier document has.

    Texts without such a passage stay as they are, spacing included.
    """
    carried = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    cut = substring_dedup.drop_repeats(docs.select("doc_id", "text", carried))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))


@_stage
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents, some more than once, so that sources reach their target weights."""
    return source_mix.mix_documents(docs)


@_stage
def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (packed, 4 bytes each) of every document, and whether they decode to its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    encoded = once(docs, byte_bpe.round_trip(spark, F.col("text"), ranks), "tokens")
    ids, whole = F.col("tokens.ids"), F.col("tokens.raw") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = (F.octet_length(ids) / 4).cast("long")
    return encoded.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"), ids.alias("token_ids"), whole.alias("round_trip"))


STAGES = [
    ("quality rules", reject_junk),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the whole ``documents`` table after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, build in STAGES:
        docs = written(build(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
