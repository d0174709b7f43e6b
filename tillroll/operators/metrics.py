"""Classification quality of churn scores: accuracy, F1, exact and sketched ROC AUC, report.

The exact ROC AUC is the Mann-Whitney statistic with ties counting half. Rows are
first counted by score and class, so only distinct scores are sorted, in ranges side
by side; each range then adds one row to the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    """num / den, with 0/0 (or any zero denominator) giving 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def confusion_counts(df: DataFrame, label: str = "churned",
                     prediction: str = "prediction") -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"))


def _wins_in_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of one range of scores in ascending order: its rows by class, and the pairs within it that are in order."""
    place, pos, neg, wins = None, 0, 0, 0.0
    for rows in batches:
        if len(rows):
            below = neg + rows.neg.cumsum() - rows.neg / 2
            wins += float((rows.pos * below).sum())
            place, pos, neg = int(rows.place.iat[0]), pos + int(rows.pos.sum()), neg + int(rows.neg.sum())
    if place is not None:
        yield pd.DataFrame({"place": [place], "pos": [float(pos)], "neg": [float(neg)], "wins": [wins]})


def roc_auc(df: DataFrame, label: str = "churned", score: str = "churn_probability") -> DataFrame:
    """Exact ROC AUC: P(score of a random positive > a random negative), ties half.

    One row ``roc_auc``; null when a class is empty. A null score is below all
    others, and any label but 1 is negative.
    """
    positive = F.coalesce(F.col(label).cast("int") == 1, F.lit(False))
    counts = df.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg"))
    ranges = (counts.repartitionByRange("score").sortWithinPartitions("score")
              .select(F.spark_partition_id().alias("place"), "pos", "neg")
              .mapInPandas(_wins_in_range, "place int, pos double, neg double, wins double"))
    start = F.struct(*(F.lit(0.0).alias(name) for name in ("pos", "neg", "wins")))
    total = F.aggregate(F.array_sort(F.collect_list(F.struct("place", "pos", "neg", "wins"))), start, lambda acc, part: F.struct(
        (acc["pos"] + part["pos"]).alias("pos"), (acc["neg"] + part["neg"]).alias("neg"),
        (acc["wins"] + part["wins"] + part["pos"] * acc["neg"]).alias("wins")))
    pairs = F.col("total.pos") * F.col("total.neg")
    return ranges.agg(total.alias("total")).select(F.when(pairs > 0, F.col("total.wins") / pairs).alias("roc_auc"))


def churn_metrics(df: DataFrame, label: str = "churned", prediction: str = "prediction",
                  score: str = "churn_probability") -> DataFrame:
    """One row: accuracy, F1 of class 1 and exact ROC AUC."""
    c = confusion_counts(df, label, prediction)
    acc = _ratio(F.col("tp") + F.col("tn"), F.col("n"))
    f1 = _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    auc = roc_auc(df, label, score)
    return c.select(acc.alias("accuracy"), f1.alias("f1"), auc.scalar().alias("roc_auc"))


def approx_roc_auc(df: DataFrame, label: str = "churned", score: str = "churn_probability",
                   bins: int = 10_000) -> DataFrame:
    """ROC AUC from class counts in ``bins`` equal score bins over [0, 1].

    Pairs that share a bin count half, so the error is at most half the share of
    positive-negative pairs that fall in one bin; scores with at most
    log10(bins) decimals are placed exactly and give the exact value. Only the
    bounded bin table (at most 2 × (bins + 1) rows) reaches the driver.
    """
    b = F.least(F.greatest(F.floor(F.rint(F.col(score).cast("double") * F.lit(1e6))
                                   * F.lit(bins) / F.lit(1e6)), F.lit(0)), F.lit(bins))
    counts = (df.groupBy(b.cast("int").alias("bin"))
              .agg(F.count_if(F.col(label) == 1).alias("pos"),
                   F.count_if(F.col(label) == 0).alias("neg")).collect())
    counts.sort(key=lambda r: r["bin"])
    neg_below, num = 0, 0.0
    P = sum(r["pos"] for r in counts)
    Q = sum(r["neg"] for r in counts)
    for r in counts:
        num += r["pos"] * (neg_below + r["neg"] / 2.0)
        neg_below += r["neg"]
    value = num / (P * Q) if P > 0 and Q > 0 else None
    return df.sparkSession.createDataFrame([(value,)], "roc_auc_est double")


def classification_report(df: DataFrame, label: str = "churned",
                          prediction: str = "prediction",
                          class_names=("Active", "Churned")) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages."""
    c = confusion_counts(df, label, prediction)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    # Class 0 is positive when its own precision and recall are computed.
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)

    def f1(p, r):
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    s0, s1 = (tn + fp), (tp + fn)
    acc = _ratio(tp + tn, n)
    f10, f11 = f1(p0, r0), f1(p1, r1)

    def wavg(a, b):
        return _ratio(a * s0 + b * s1, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    null = F.lit(None).cast("double")
    return c.select(F.inline(F.array(
        row(class_names[0], p0, r0, f10, s0),
        row(class_names[1], p1, r1, f11, s1),
        row("accuracy", null, null, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f10 + f11) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f10, f11), n))))
