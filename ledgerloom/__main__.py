"""Run one job from the command line.

    python -m ledgerloom kpis.daily_kpis /data/tables --out /data/out/daily_kpis
    python -m ledgerloom orders.window_closed /data/tables --param start="2024-03-01 00:00:00" --show 20

The job is ``ledgerloom.plans.<module>.<function>``; ``--param`` passes keyword arguments.  Without
``--local`` the session comes from ``spark-submit`` (cluster settings apply); the library's scale
settings are added on top where the cluster leaves them unset.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable
from typing import get_type_hints

from pyspark.sql import SparkSession

from ledgerloom.session import SCALE_SETTINGS, local_session


def typed_params(job: Callable, params: dict[str, str]) -> dict:
    """Text parameters converted to the types that the job's signature declares."""
    hints = get_type_hints(job)
    convert = {int: int, float: float, bool: lambda v: v.strip().lower() in ("true", "yes", "1")}
    return {name: convert.get(hints.get(name), str)(value) for name, value in params.items()}


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="ledgerloom", description="Run one ledgerloom job.")
    ap.add_argument("job", help="module.function below ledgerloom.plans, for example kpis.daily_kpis")
    ap.add_argument("data_dir", help="folder holding <table>.parquet")
    ap.add_argument("--out", help="write the result here as Parquet (overwrite)")
    ap.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    ap.add_argument("--show", type=int, default=0, help="print this many rows")
    ap.add_argument("--param", action="append", default=[], help="keyword argument name=value")
    ap.add_argument("--local", action="store_true", help="run on a local session")
    a = ap.parse_args(argv)

    module, func = a.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"ledgerloom.plans.{module}"), func)
    params = typed_params(job, dict(p.split("=", 1) for p in a.param))
    if a.local:
        spark = local_session()
    else:
        spark = SparkSession.builder.appName(f"ledgerloom {a.job}").getOrCreate()
        for k, v in SCALE_SETTINGS.items():
            if spark.conf.get(k, None) is None:
                spark.conf.set(k, v)
    df = job(spark, a.data_dir, **params)
    if a.out:
        df.write.mode("overwrite").format(a.format).option("header", "true").save(a.out)
    if a.show or not a.out:
        df.show(a.show or 20, truncate=False)


if __name__ == "__main__":
    main()
