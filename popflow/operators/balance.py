"""One source's estimates scaled to another's totals for every ward and age group."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLOSE = 1e-9  # greatest part by which a total may be missed when the search stops
GOOD_ENOUGH = 1e-6  # and by which it counts as met
ROUNDS = 20_000

FACTORS = "gender string, ward_code string, age_group_to int, factor double, missed_by double"


def fit_factors(amounts: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, float]:
    """Factors by which ``amounts`` add up to the totals of ``rows`` and ``columns``, and the part by which the worst is missed.

    Rows and columns are scaled to their totals in turn.  What stands in a row
    or column without any amount can't be scaled, so its total is missed whole.
    """

    def scale(totals: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return np.divide(totals, sums, out=np.zeros_like(sums), where=sums > 0)

    across, missed = np.ones(len(columns)), np.inf
    for _ in range(ROUNDS):
        down = scale(rows, amounts @ across)
        across = scale(columns, down @ amounts)
        found = down * (amounts @ across), across * (down @ amounts)
        missed = max(np.max(np.abs(f - t) / np.where(t > 0, t, 1)) for f, t in zip(found, (rows, columns)))
        if missed < CLOSE:
            break
    return np.outer(down, across), float(missed)


def _factors(cells: pd.DataFrame) -> pd.DataFrame:
    table = cells.pivot_table(index="ward_code", columns="age_group_to", values=["scaled", "target"], aggfunc="sum", fill_value=0.0)
    target = table["target"].to_numpy(dtype=float)
    factors, missed = fit_factors(table["scaled"].to_numpy(dtype=float), target.sum(axis=1), target.sum(axis=0))
    out = pd.DataFrame(factors, index=table.index, columns=table["scaled"].columns).stack().rename("factor").reset_index()
    return out.assign(gender=cells["gender"].iloc[0], missed_by=missed)[["gender", "ward_code", "age_group_to", "factor", "missed_by"]]


def balanced_estimates(standard: DataFrame, scaled: str, target: str, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """``scaled``'s estimates beside the same scaled to ``target``'s totals; and how well each gender's are met.

    ``standard`` holds standard estimates.  Men and women are treated apart; only
    wards and age groups that both sources have take part.  ``balanced`` is
    ``value`` times a factor of its ward and one of its age group.  Where no
    such factors meet all totals, ``met`` of the second table is false and
    ``balanced`` is null.

    Estimates are summed by ward and age group first, so a task that searches
    the factors of a gender holds one number for each of these.  ``keep`` may
    write the factors, which both results use.
    """
    usable = standard.where(F.col("source").isin(scaled, target) & F.col("gender").isin("M", "F") & F.col("ward_code").isNotNull() & F.col("age_group_to").isNotNull())
    of = {name: F.when(F.col("source") == source, F.col("value")) for name, source in (("scaled", scaled), ("target", target))}
    cells = usable.groupBy("gender", "ward_code", "age_group_to").agg(*[F.sum(v).alias(name) for name, v in of.items()])
    for unit in ("ward_code", "age_group_to"):
        for name in of:
            cells = cells.withColumn(f"{unit}_{name}", F.count(name).over(Window.partitionBy("gender", unit)) > 0)
    kept = cells.where(" AND ".join(f"{unit}_{name}" for unit in ("ward_code", "age_group_to") for name in of))
    kept = kept.select("gender", "ward_code", "age_group_to", *[F.coalesce(name, F.lit(0.0)).alias(name) for name in of])
    factors = keep(kept.groupBy("gender").applyInPandas(_factors, FACTORS))
    met = F.col("missed_by") <= GOOD_ENOUGH
    balanced = usable.where(F.col("source") == scaled).join(factors, ["gender", "ward_code", "age_group_to"])
    balanced = balanced.select("global_id", "ward_code", "gender", "age_group_to", "value", F.when(met, F.col("value") * F.col("factor")).alias("balanced"))
    return balanced, factors.groupBy("gender").agg(F.max("missed_by").alias("missed_by")).withColumn("met", met)
