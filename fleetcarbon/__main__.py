"""Command line: run one named query or job over a folder of input tables.

    python -m fleetcarbon hour_extremes /data/landing
    python -m fleetcarbon build_trip_facts /data/landing --master local[8]

Queries print their result (up to ``--rows`` rows); jobs write their tables
under ``spark.checkpoint.dir`` and print what they return.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from fleetcarbon.plans import jobs, queries
from fleetcarbon.session import build_session
from fleetcarbon.streaming import pipelines


def _runnables() -> dict:
    found = {}
    for module in (queries, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] in (["spark", "d"],):
                    found[name] = fn
    for name in ("raw_ingest", "clean_append", "monthly_totals", "rejection_funnel"):
        found[f"streaming_{name}"] = getattr(pipelines, name)
    return found


def main() -> None:
    runnables = _runnables()
    parser = argparse.ArgumentParser(prog="fleetcarbon", description=__doc__.splitlines()[0])
    parser.add_argument("name", choices=sorted(runnables))
    parser.add_argument("tables_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--rows", type=int, default=50)
    args = parser.parse_args()
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(message)s")
    spark = build_session(master=args.master)
    spark.sparkContext.setLogLevel("WARN")
    result = runnables[args.name](spark, args.tables_dir)
    for title, df in (result.items() if isinstance(result, dict) else [(args.name, result)]):
        print(title)
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
