"""Command line: ``python -m starbias <command> <data_dir> [options]``.

Commands:
  refresh <data_dir>                 ingest the deliveries and rebuild every report
  query <name> <data_dir> [--out P]  run one named query; print it or write Parquet to P
  list                               list the named queries
"""

from __future__ import annotations

import argparse
import inspect

from starbias.plans import jobs, queries


def _named_queries() -> dict:
    found = {}
    for module in (queries, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (not name.startswith("_") and fn.__module__ == module.__name__
                    and params == ["spark", "data_dir"] and name not in ("raw", "typed")):
                found[name] = fn
    for name in ("rating_by_year", "rating_by_month", "rating_by_dayofweek", "rating_by_dayofmonth"):
        found[name] = getattr(queries, name)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starbias", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh")
    refresh.add_argument("data_dir")
    one = sub.add_parser("query")
    one.add_argument("name")
    one.add_argument("data_dir")
    one.add_argument("--out")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    named = _named_queries()
    if args.command == "list":
        for name, fn in named.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return

    from starbias.session import get_spark

    spark = get_spark()
    if args.command == "refresh":
        jobs.refresh_all_reports(spark, args.data_dir).show(truncate=False)
    else:
        df = named[args.name](spark, args.data_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
