"""Token counts: what every context limit costs, from an exact histogram of lengths.

Documents are counted by encoded length. Sums over all longer lengths then answer, for
any context limit, how many documents are cut, how many tokens remain and how many are
lost; running counts give quantiles. The table has one row per distinct length, however
many documents there are.

Defined results: a null text counts as empty and has no tokens; an empty table has an
empty result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalmix.llm.encoders import rank_path, text_encoder
from loyalmix.storage import checkpoint_root

#: Lengths that are summed in one group; sums of whole groups are added afterwards.
GROUP = 4096


def encoded_length(text: Column, path: str | None = None) -> Column:
    """Number of tokens of ``text``."""
    path = path or rank_path()

    def lengths(texts: pd.Series) -> pd.Series:
        encode = text_encoder(path)
        return texts.map(lambda t: len(encode(t)) // 4)

    return F.pandas_udf(lengths, "long")(text)


def context_limits(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per distinct length, taken as the context limit.

    ``documents`` have exactly that length, ``documents_within`` at most; ``share_within``
    is the latter's share of all. ``documents_longer`` and ``tokens_longer`` are of those
    beyond the limit, ``tokens_kept`` and ``tokens_lost`` what truncation leaves and cuts.
    """
    checkpoint_root(lengths.sparkSession)
    counts = (
        lengths.groupBy(F.col(length).alias("context_limit"))
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("tokens", F.col("context_limit") * F.col("documents"))
        .withColumn("group__", F.floor(F.col("context_limit") / GROUP))
        .checkpoint()  # used twice below; counting again would encode every text again
    )
    groups = counts.groupBy("group__").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    # One row for each 4096 lengths: few enough to sum in one task.
    above = Window.orderBy(F.desc("group__")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("group__")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    groups = groups.select(
        "group__",
        F.coalesce(F.sum("d").over(above), F.lit(0)).alias("d_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("group__").orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    limit, lost = F.col("context_limit"), F.col("tokens_lost")
    return (
        counts.join(groups, "group__")
        .withColumn("documents_longer", F.col("d_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0)))
        .withColumn("tokens_longer", F.col("t_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
        .withColumn("documents_within", F.col("all_documents") - F.col("documents_longer"))
        .withColumn("tokens_lost", F.col("tokens_longer") - limit * F.col("documents_longer"))
        .select(
            "context_limit", "documents", "documents_within",
            (F.col("documents_within") / F.col("all_documents")).alias("share_within"),
            "documents_longer", "tokens_longer", (F.col("all_tokens") - lost).alias("tokens_kept"), "tokens_lost",
        )
    )


def quantile(limits: DataFrame, share: float) -> DataFrame:
    """The shortest length that at least ``share`` of the documents don't exceed."""
    return limits.where(F.col("share_within") >= share).agg(F.min("context_limit").alias("context_limit"))


def kept_tokens(limits: DataFrame, limit: int) -> DataFrame:
    """Tokens that remain when every document is cut to ``limit``, which need not be one of the lengths."""
    # Lengths between two listed ones have no documents, so the next lower row holds.
    below = F.when(F.col("context_limit") <= limit, F.col("context_limit"))
    row = F.struct("tokens_kept", "tokens_lost", "tokens_longer", "documents_longer")
    found = limits.agg(F.max_by(row, below).alias("r"), F.sum("documents").alias("n"))
    total = F.col("r.tokens_kept") + F.col("r.tokens_lost")
    return found.select(
        F.coalesce(total - F.col("r.tokens_longer") + limit * F.col("r.documents_longer"), limit * F.col("n"), F.lit(0))
        .alias("tokens_kept")
    )
