"""From raw documents to packed training sequences.

Each stage reads what the one before kept and its decisions take effect: poor
texts and all but one of each group of near-duplicates go, personal data is
masked, sources are mixed to their target weights, and the result is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.llm.minhash_dedup import drop_near_duplicates
from transitlake.llm.packing import pack_documents
from transitlake.llm.personal_data import without_personal_data
from transitlake.llm.quality import good_documents
from transitlake.llm.source_mixing import mixed_documents
from transitlake.llm.tables import stored
from transitlake.llm.token_ids import tokenizer_file


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from ``labels`` does not reject."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    return without_personal_data(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
