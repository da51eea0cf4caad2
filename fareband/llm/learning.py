"""Labelled rows for fitting a classifier."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareband.llm.tables import stored


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int, id_col: str = "doc_id",
                   text_col: str = "text") -> tuple[DataFrame, dict[int, int]]:
    """Texts to learn from, and how many labelled rows each label (0 and 1) has in all.

    ``docs`` has the texts, ``labels`` the labels of their ids. At most ``per_label`` different texts of each
    label are taken, the first by a hash of the text, each from one row. Only ids, labels and hashes are
    shuffled; the texts are read for the chosen ids alone. Rows without an id or with another label are
    left out.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    ties = stored(docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_tie")).join(known, "_id"), "labelled")
    sizes = ties.groupBy("_label").agg(F.count("*").alias("n"), F.approx_count_distinct("_tie").alias("texts")).collect()
    # Hashes are spread evenly, so those below a bound hold enough texts, however many there are.
    reach = {int(r["_label"]): min(1.0, (2 * per_label + 50) / max(1, r["texts"])) for r in sizes}
    low = F.lit(False)
    for label, share in reach.items():
        low = low | ((F.col("_label") == label) & (F.col("_tie") <= int(min(2**63 - 1, -(2**63) + share * 2**64))))
    texts = ties.where(low).groupBy("_label", "_tie").agg(F.min("_id").alias("_id"))
    place = F.row_number().over(Window.partitionBy("_label").orderBy("_tie"))
    chosen = texts.withColumn("_place", place).where(F.col("_place") <= per_label).drop("_place")
    rows = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).where(F.xxhash64(text_col) == F.col("_tie"))
    # An id can be repeated: one row of each text stays.
    one = rows.groupBy("_label", "_tie").agg(F.min(F.struct(*docs.columns)).alias("_row"))
    return stored(one.select("_row.*", F.col("_label").alias(label_col)), "training-texts"), {int(r["_label"]): int(r["n"]) for r in sizes}


def balanced_sample(labelled: DataFrame, label_col: str, text_col: str, per_label: int) -> tuple[DataFrame, dict[int, int]]:
    """At most ``per_label`` texts of each label (0 and 1), the first by a hash of the text, and how many rows
    each label has in all. Of a text's copies with the same label one is taken, the smallest by its other
    columns. Rows with another label or NULL are left out. The sample is stored once."""
    known = labelled.where(F.col(label_col).isin(0, 1))
    totals = {int(r[0]): int(r[1]) for r in known.groupBy(label_col).count().collect()}
    order = Window.partitionBy(label_col).orderBy("_tie")
    # The texts follow only for the chosen hashes, so that no window sorts whole texts.
    ties = known.select(label_col, F.xxhash64(text_col).alias("_tie")).distinct()
    chosen = ties.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_label).drop("_place")
    rows = known.withColumn("_tie", F.xxhash64(text_col)).join(F.broadcast(chosen), [label_col, "_tie"])
    others = F.struct(*[c for c in labelled.columns if c != label_col])
    sample = rows.groupBy(label_col, "_tie").agg(F.min(others).alias("_row")).select(label_col, "_tie", "_row.*")
    return stored(sample, "training-sample"), totals


def prior_shift(sampled: np.ndarray, totals: dict[int, int]) -> float:
    """What to add to a log-odds score learned on a balanced sample so that it fits all labelled rows."""
    ones, zeros = (sampled == 1).sum() + 1, (sampled == 0).sum() + 1
    return float(np.log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 1)) - np.log(ones / zeros))
