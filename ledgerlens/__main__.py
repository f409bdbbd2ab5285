"""Command line: run the quarterly refresh, the incremental load, the report from delivered files, or one job.

    python -m ledgerlens refresh DATA_DIR OUT_DIR
    python -m ledgerlens incremental DATA_DIR OUT_DIR
    python -m ledgerlens report ARCHIVES REGISTRY_FILES OUT_DIR
    python -m ledgerlens job NAME DATA_DIR [--rows N] [--out PATH]

With --out, a job's result is written as Parquet to PATH instead of printed.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlens.plans import analytics, api, exports, ledger, listings, registry, star
from ledgerlens.plans.delivered import report_delivered
from ledgerlens.plans.incremental import run_load_star_incremental
from ledgerlens.plans.refresh import run_quarterly_refresh
from ledgerlens.session import build_session

_JOB_MODULES = (ledger, registry, star, analytics, api, listings, exports)


def jobs() -> dict:
    """Every `(spark, data_dir)` job of the plan modules, by name."""
    found = {}
    for module in _JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "data_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and takes_folder and rest_optional and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("refresh", "incremental"):
        p = sub.add_parser(command)
        p.add_argument("data_dir")
        p.add_argument("out_dir")
    p = sub.add_parser("report")
    p.add_argument("archives")
    p.add_argument("registry_files")
    p.add_argument("out_dir")
    p = sub.add_parser("job")
    p.add_argument("name", choices=sorted(jobs()))
    p.add_argument("data_dir")
    p.add_argument("--rows", type=int, default=20)
    p.add_argument("--out")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        run_quarterly_refresh(spark, args.data_dir, args.out_dir).show(truncate=False)
    elif args.command == "incremental":
        print(run_load_star_incremental(spark, args.data_dir, args.out_dir).count(), "expense rows loaded")
    elif args.command == "report":
        report_delivered(spark, args.archives, args.registry_files, args.out_dir).show(truncate=False)
    else:
        result = jobs()[args.name](spark, args.data_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
