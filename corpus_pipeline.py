"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents, folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last return the columns
of ``documents``, whatever these are.

Defined results: the first stage rejects null and empty texts, as it does all of fewer than
ten words. A text that the fourth stage leaves empty is packed as its end token alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalmix.llm import jobs, repeated_passages, repetition, simhash, toxicity
from loyalmix.storage import scratch_dir


def keep_well_formed(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave out very short documents and those that mostly repeat themselves."""
    return documents.where(repetition.repetition(F.col("text"))["kept"])


def keep_civil(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave out toxic documents, as the folder's labels teach to tell them."""
    model = toxicity.fit(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return documents.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def keep_one_of_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_per_group(documents)


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take passages that occur more than once out of the texts."""
    rest = repeated_passages.remove_repeated(documents, counts=False)
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return jobs.pack_documents(documents)


STAGES = [
    ("quality rules", keep_well_formed),
    ("toxicity", keep_civil),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the folder's documents; what each returns is written to the shared scratch folder."""
    root = scratch_dir(spark, "corpus")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{root}/{number}")
        documents = spark.read.parquet(f"{root}/{number}")
    return documents
