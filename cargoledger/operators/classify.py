"""Suggest charge codes for uncoded lines from their descriptions.

The model is learned with Spark aggregates over coded lines:

* a description seen with codes gets its most frequent code (ties: smallest code);
* an unseen description is scored with multinomial Naive Bayes over its word
  tokens (add-one smoothing) against every known code.

Descriptions are compared case- and edge-space-insensitively, so 'Sea Freight '
and 'SEA FREIGHT' predict alike.  Work is per distinct description, not per line,
and the per-code parameters (one row per code, like pivot values) are the only
thing read back to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoledger.functions import columns as C
from cargoledger.operators.skew import split_hot_join


def description_key(c) -> Column:
    """Lower-cased, trimmed description with inner runs of whitespace collapsed."""
    return F.regexp_replace(F.lower(C.strip(c)), r"(?U)\s+", " ")


def tokens(c) -> Column:
    return F.array_distinct(F.regexp_extract_all(c, F.lit(r"(\p{L}+)"), 1))


@dataclass
class CodeModel:
    exact: DataFrame  # (d, code): majority code per seen description
    token_counts: DataFrame  # (token, code, n)
    codes: list[tuple[str, float, float]]  # (code, log prior, log of smoothed token total)

    def predict_keys(self, keys: DataFrame) -> DataFrame:
        """(d) -> (d, predicted_code) for distinct description keys."""
        seen = keys.join(self.exact, "d", "inner").select("d", F.col("code").alias("predicted_code"))
        unseen = keys.join(self.exact, "d", "left_anti").withColumn("_tokens", tokens(F.col("d")))
        partial = (
            unseen.select("d", F.explode("_tokens").alias("token"))
            .join(self.token_counts, "token", "inner")
            .groupBy("d", "code")
            .agg(F.sum(F.log(F.col("n") + 1)).alias("s"))
            .groupBy("d")
            .agg(F.map_from_entries(F.collect_list(F.struct("code", "s"))).alias("_s"))
        )
        scored = unseen.join(partial, "d", "left")
        m = F.size("_tokens").cast("double")
        candidates = F.array(
            *[
                F.struct(
                    (F.lit(prior) - m * F.lit(log_total) + F.coalesce(F.col("_s")[F.lit(code)], F.lit(0.0))).alias(
                        "score"
                    ),
                    F.lit(code).alias("code"),
                )
                for code, prior, log_total in self.codes
            ]
        )
        # Highest score wins; among equal scores the smallest code.
        best = F.aggregate(
            candidates,
            candidates[0],
            lambda acc, x: F.when(
                (x["score"] > acc["score"]) | ((x["score"] == acc["score"]) & (x["code"] < acc["code"])), x
            ).otherwise(acc),
        )
        guessed = scored.select("d", best["code"].alias("predicted_code"))
        return seen.unionByName(guessed)


def train_code_model(coded: DataFrame) -> CodeModel:
    """Learn from lines with a code and a description (codes trimmed and upper-cased)."""
    lab = coded.where(F.col("charge_code").isNotNull() & F.col("description").isNotNull()).select(
        description_key("description").alias("d"), F.upper(C.strip("charge_code")).alias("code")
    )
    pairs = lab.groupBy("d", "code").agg(F.count(F.lit(1)).alias("n"))
    top = pairs.groupBy("d").agg(F.max("n").alias("_top"))
    exact = (
        pairs.join(top, "d").where(F.col("n") == F.col("_top")).groupBy("d").agg(F.min("code").alias("code"))
    )
    token_counts = (
        pairs.select("code", "n", F.explode(tokens(F.col("d"))).alias("token"))
        .groupBy("token", "code")
        .agg(F.sum("n").alias("n"))
    )
    vocab = token_counts.select("token").distinct().count()
    per_code = pairs.groupBy("code").agg(F.sum("n").alias("lines")).join(
        token_counts.groupBy("code").agg(F.sum("n").alias("tokens")), "code", "left"
    )
    rows = per_code.collect()
    total = sum(r["lines"] for r in rows)
    k = len(rows)
    codes = sorted(
        (
            r["code"],
            math.log((r["lines"] + 1) / (total + k)),
            math.log((r["tokens"] or 0) + vocab + 1),
        )
        for r in rows
    )
    return CodeModel(exact, token_counts, codes)


def predict_codes(model: CodeModel, lines: DataFrame) -> DataFrame:
    """Lines with a NULL code and a description, each with its predicted code."""
    targets = lines.where(F.col("charge_code").isNull() & F.col("description").isNotNull()).withColumn(
        "d", description_key("description")
    )
    preds = model.predict_keys(targets.select("d").distinct())
    found = split_hot_join(targets, F.col("d"), preds.withColumnRenamed("d", "_known"), "_known", how="inner")
    return found.select("source_file", "source_row", "description", "predicted_code")


def holdout_accuracy(model: CodeModel, held_out: DataFrame) -> DataFrame:
    """One row: held-out coded lines, correct predictions and their share."""
    rows = held_out.where(F.col("charge_code").isNotNull() & F.col("description").isNotNull()).groupBy(
        description_key("description").alias("d"), F.upper(C.strip("charge_code")).alias("code")
    ).agg(F.count(F.lit(1)).alias("n"))
    preds = model.predict_keys(rows.select("d").distinct())
    scored = rows.join(preds, "d", "inner")
    return scored.agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("code") == F.col("predicted_code"), F.col("n")).otherwise(0)).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("lines"))
