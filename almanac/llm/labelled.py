"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, learn_from: Column, per_class: int
) -> tuple[DataFrame, float]:
    """Texts with their label (columns text, label), and the log odds of label 1 among all labels.

    Of the rows of ``labels`` (doc_id, ``label``) that meet ``learn_from``, at most ``per_class``
    of each class are taken, in the order of a hash of their doc_id.  Null labels, null ids and
    ids with both labels are left out.  The sample is kept on the shared folder.
    """
    known = (
        labels.where(learn_from).where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("most"))
        .where("label = most").select("doc_id", "label")
    )
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = known.where("label = 0").orderBy(order).limit(per_class).unionByName(
        known.where("label = 1").orderBy(order).limit(per_class)
    )
    # At most 2 * per_class rows of two numbers: small enough to send everywhere.
    texts = documents.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id")
    odds = math.log((sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1))
    return texts.select("text", "n_chars", F.col("label").cast("int")).checkpoint(), odds
