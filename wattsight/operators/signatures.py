"""Edge signatures: positional mean (and sample variance) of edge windows.

For a group of windows (one appliance of one house), element k of the
signature is the mean of the k-th values of its windows, for k below the
group's shortest window.  Windows have a small fixed maximum length, so every
position is its own aggregate column: one grouped aggregation, with partial
aggregation before the shuffle, computes all positions of both sides at
once.  A group with very many edges is combined map-side and never meets in
one task as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = ["house", "appliance_id"]


def _element(col: str, k: int) -> Column:
    """The k-th (0-based) element of an array column, null past its end."""
    return F.try_element_at(F.col(col), F.lit(k + 1))


def edge_signatures(
    windows: DataFrame,
    keys: list[str] = GROUP,
    length: int = 10,
    with_variance: bool = True,
    complex_values: bool = False,
    drop_equal: bool = True,
) -> DataFrame:
    """One row per group: n_edges, on/off signature (and variance) arrays.

    ``windows`` has ``keys``, ``on_window`` and ``off_window`` (at most
    ``length`` values are used).  A variance over a single edge is NaN.  With
    ``drop_equal`` groups whose ON and OFF signatures are equal are dropped.
    """
    aggs = [F.count(F.lit(1)).alias("n_edges")]
    for side in ("on", "off"):
        w = f"{side}_window"
        aggs.append(F.least(F.min(F.size(w)), F.lit(length)).alias(f"_{side}_len"))
        for k in range(length):
            e = _element(w, k)
            if complex_values:
                aggs += [F.avg(e["re"]).alias(f"_{side}_re{k}"), F.avg(e["im"]).alias(f"_{side}_im{k}")]
            else:
                aggs.append(F.avg(e).alias(f"_{side}_m{k}"))
                if with_variance:
                    aggs.append(F.var_samp(e).alias(f"_{side}_v{k}"))
    g = windows.groupBy(*keys).agg(*aggs)

    def positions(side: str, item) -> Column:
        return F.slice(F.array(*[item(side, k) for k in range(length)]), 1, F.col(f"_{side}_len"))

    if complex_values:
        def mean(side, k):
            return F.struct(F.col(f"_{side}_re{k}").alias("re"), F.col(f"_{side}_im{k}").alias("im"))
    else:
        def mean(side, k):
            return F.col(f"_{side}_m{k}")

    def variance(side, k):
        return F.when(F.col("n_edges") == 1, F.lit(float("nan"))).otherwise(F.col(f"_{side}_v{k}"))

    cols = [*keys, "n_edges", positions("on", mean).alias("on_signature"), positions("off", mean).alias("off_signature")]
    if with_variance and not complex_values:
        cols += [positions("on", variance).alias("on_variance"), positions("off", variance).alias("off_variance")]
    res = g.select(*cols)
    if drop_equal:
        res = res.filter(F.col("on_signature") != F.col("off_signature"))
    return res


def restrict_to_submission(signatures: DataFrame, submission: DataFrame) -> DataFrame:
    """Signatures of appliances the submission asks to predict (each kept once)."""
    wanted = submission.select("house", "appliance_id").distinct()
    return signatures.join(wanted, on=["house", "appliance_id"], how="left_semi")
