"""Command line: run the batch job, or any query, against a folder of feeds.

    python -m recordgate run --tables /data/feeds --out /data/policies [--format parquet]
    python -m recordgate run --csv /data/extract.csv --out /data/policies
    python -m recordgate run --tables /data/feeds --database policies [--export /data/extracts]
    python -m recordgate query lapse_rate_by_segment --tables /data/feeds [--out /data/result]
    python -m recordgate list
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from recordgate.plans import book_queries, queries


def _query_functions() -> dict:
    names = {}
    for module in (queries, book_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters) == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame":
                names[name] = fn
    names["enrich"] = names.pop("enrich_gold")
    return names


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recordgate")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="batch run: Bronze, gate, Gold, audit, summaries, CSV extracts")
    run.add_argument("--tables", help="folder holding policy_extract.parquet")
    run.add_argument("--csv", help="headed CSV extract to read instead, under the declared schema")
    run.add_argument("--out", help="folder for the layers")
    run.add_argument("--database", help="write the layers as catalog tables in this database instead")
    run.add_argument("--export", help="folder for the CSV extracts when writing catalog tables")
    run.add_argument("--format", default="parquet")
    run.add_argument("--run-id")
    query = sub.add_parser("query", help="run one query and show or write its result")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", help="write the result here as Parquet instead of showing it")
    sub.add_parser("list", help="list the queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(_query_functions()):
            print(name)
        return 0

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    from recordgate.plans import jobs
    from recordgate.session import build_session
    from recordgate.sources.readers import read_table

    spark = build_session()
    if args.command == "run":
        if (args.tables is None) == (args.csv is None):
            print("give exactly one of --tables or --csv", file=sys.stderr)
            return 2
        source = (jobs.read_source_csv(spark, args.csv) if args.csv
                  else read_table(spark, args.tables, "policy_extract"))
        if (args.out is None) == (args.database is None):
            print("give exactly one of --out or --database", file=sys.stderr)
            return 2
        if args.database:
            targets = jobs.RunTargets.tables(args.database, fmt=args.format, export_dir=args.export)
        else:
            targets = jobs.RunTargets.under(args.out.rstrip("/"), fmt=args.format)
        report = jobs.run_policy_quality(source, targets, run_id=args.run_id)
        print(report.describe())
        return 0
    fn = _query_functions().get(args.name)
    if fn is None:
        print(f"unknown query {args.name!r}; see 'python -m recordgate list'", file=sys.stderr)
        return 2
    result = fn(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
