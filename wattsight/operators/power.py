"""Complex power features of each sample (narrow projections over flat columns).

Power is computed on plain double columns, one projection per step, and the
complex struct columns are built only at the end, so the generated code
stays small and every part is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsight.sources.signal import HARMONICS

POWER_COLS = [f"power_{h}" for h in HARMONICS]
FEATURE_COLS = POWER_COLS + [
    "real_power_fund",
    "app_power_fund",
    "net_power",
    "real_power",
    "reac_power",
    "app_power",
    "power_factor_fund",
]


def _struct(r: str, i: str):
    return F.struct(F.col(r).alias("re"), F.col(i).alias("im"))


def add_power(df: DataFrame) -> DataFrame:
    """Append power_h = v_h * conj(i_h), fundamental and net power features."""
    keep = df.columns
    parts = []
    for h in HARMONICS:
        parts += [
            F.col(f"v_{h}.re").alias(f"_vr_{h}"),
            F.col(f"v_{h}.im").alias(f"_vi_{h}"),
            F.col(f"i_{h}.re").alias(f"_ir_{h}"),
            F.col(f"i_{h}.im").alias(f"_ii_{h}"),
        ]
    flat = df.select(*keep, *parts)
    prods = []
    for h in HARMONICS:
        vr, vi, ir, ii = (F.col(f"_{x}_{h}") for x in ("vr", "vi", "ir", "ii"))
        prods += [(vr * ir + vi * ii).alias(f"_pr_{h}"), (vi * ir - vr * ii).alias(f"_pi_{h}")]
    p = flat.select(*keep, *prods)
    net_r, net_i = None, None
    for h in HARMONICS:
        net_r = F.col(f"_pr_{h}") if net_r is None else net_r + F.col(f"_pr_{h}")
        net_i = F.col(f"_pi_{h}") if net_i is None else net_i + F.col(f"_pi_{h}")
    n = p.select("*", net_r.alias("_nr"), net_i.alias("_ni"))
    mod = n.select(
        "*",
        F.sqrt(F.col("_pr_fund") * F.col("_pr_fund") + F.col("_pi_fund") * F.col("_pi_fund")).alias("_af"),
        F.sqrt(F.col("_nr") * F.col("_nr") + F.col("_ni") * F.col("_ni")).alias("_an"),
    )
    return mod.select(
        *keep,
        *[_struct(f"_pr_{h}", f"_pi_{h}").alias(f"power_{h}") for h in HARMONICS],
        F.col("_pr_fund").alias("real_power_fund"),
        F.col("_af").alias("app_power_fund"),
        _struct("_nr", "_ni").alias("net_power"),
        F.col("_nr").alias("real_power"),
        F.col("_ni").alias("reac_power"),
        F.col("_an").alias("app_power"),
        F.when(F.col("_af") != 0, F.col("_pr_fund") / F.col("_af")).alias("power_factor_fund"),
    )
