"""Mixes sources to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent from 0
(all sources alike) to 1 (as they are).  The exponent is bisected: the smallest
one at which the mixture's entropy is at most the target and no source is
repeated too often.  Each source then has a budget of tokens, which it fills
from a new random permutation of its documents for every epoch.  The mixture is
cut into blocks, and each block holds every source at its weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.tables import read_table
from tickforge.session import stored

TARGET_ENTROPY = 0.9
MAX_EPOCHS = 4.0
BLOCK_TOKENS = 1 << 20
# A source's permutation is cut into parts of about so many documents.
PART_DOCS = 50_000
# Each pass over the sources halves the interval of exponents so often.
HALVINGS, PASSES = 4, 6


def word_count(text: Column) -> Column:
    """Runs of characters between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _entropies(sources: DataFrame, exponents: list[float]) -> dict[float, float]:
    """Entropy of the mixture at each exponent."""
    tried = sources.select("share", F.explode(F.lit(exponents)).alias("exponent"))
    power = F.pow("share", "exponent")
    sums = tried.groupBy("exponent").agg(F.sum(power).alias("total"), F.sum(power * F.log("share")).alias("logs"))
    return {x: math.log(total) - x * logs / total for x, total, logs in sums.collect()}


def mixing_exponent(sources: DataFrame, target_entropy: float = TARGET_ENTROPY, max_epochs: float = MAX_EPOCHS) -> float:
    """The exponent for ``sources`` (share of all tokens); shares are positive and sum to 1.

    ``target_entropy`` is a part of the highest possible entropy.  Sources that
    are more even than that already keep their shares.
    """
    count, least, most = sources.agg(F.count("*"), F.min("share"), F.max("share")).first()
    if count < 2:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        step = (high - low) / 2 ** HALVINGS
        entropies = _entropies(sources, [low + step * i for i in range(2 ** HALVINGS)])
        high = min([high, *(x for x, entropy in entropies.items()
                            if entropy <= target_entropy * math.log(count) and (most / least) ** (1 - x) <= max_epochs)])
        low = max(low, high - step)
    return high


def mix_sources(docs: DataFrame, tokens: Column, target_entropy: float = TARGET_ENTROPY, max_epochs: float = MAX_EPOCHS,
                block_tokens: int = BLOCK_TOKENS, seed: int = 1) -> DataFrame:
    """(doc, epoch, block, position): rows of ``docs`` as structs, as often as the mixture takes them.

    ``tokens`` counts the tokens of a row; each counts as one at least.  The
    budget is the smallest that uses every document once, so none is lost, and
    none is used more than ``max_epochs`` times (rounded up).  Reading by block
    and position gives the mixture.  A null source is one source with the empty
    name.  An empty table gives an empty result.
    """
    rows = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row"),
                              F.coalesce(docs["source"].cast("string"), F.lit("")).alias("source"),
                              F.greatest(tokens, F.lit(1)).cast("long").alias("tokens")), "mixing", compression="zstd")
    drawn = rows.select("row", "source", "tokens")
    sizes = stored(drawn.groupBy("source").agg(F.sum("tokens").alias("size"), F.count("*").alias("docs")), "mixing")
    total = sizes.agg(F.sum("size")).first()[0] or 1
    sources = sizes.withColumn("share", F.col("size") / total)
    exponent = mixing_exponent(sources, target_entropy, max_epochs)
    # The largest source is used once, all others as often or more.
    largest = sources.agg(F.max("share")).first()[0] or 1.0
    budget = sources.withColumn("epochs", F.pow(largest / F.col("share"), F.lit(1 - exponent))).select(
        "source", F.round(F.col("epochs") * F.col("size")).alias("quota"),
        F.ceil(F.round("epochs", 9)).alias("epochs"), F.ceil(F.col("docs") / PART_DOCS).alias("parts"))
    blocks = math.ceil((budget.agg(F.sum("quota")).first()[0] or 1) / block_tokens)

    order = F.xxhash64("row", "epoch", F.lit(seed))
    drawn = (drawn.join(budget, "source").withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("epochs") - 1)))
             .withColumn("order", order).withColumn("part", F.floor((F.col("order") / 2.0 ** 64 + 0.5) * F.col("parts"))))
    part = ["source", "epoch", "part"]
    before = drawn.groupBy(*part).agg(F.sum("tokens").alias("held")).withColumn(
        "before", F.sum("held").over(Window.partitionBy("source").orderBy("epoch", "part")) - F.col("held")).drop("held")
    inside = F.sum("tokens").over(Window.partitionBy(*part).orderBy("order", "row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("tokens")
    placed = drawn.withColumn("inside", inside).join(before, part).withColumn(
        "start", F.col("before") + F.col("inside")).where("start < quota")
    placed = placed.withColumn("block", F.floor(F.col("start") / F.col("quota") * blocks))
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64("order", F.lit(seed)), "row", "epoch")
    places = placed.select("row", "epoch", "block", F.row_number().over(shuffled).alias("position"))
    return rows.select("row", "doc").join(places, "row").drop("row")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of all documents by words: which document comes where, and how often."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("n_words"))
    return mix_sources(docs, F.col("n_words")).select("doc.*", "epoch", "block", "position")
