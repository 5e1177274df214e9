"""Run one named query and write its result.

    spark-submit --py-files rillet.zip rillet/__main__.py batch.top3_item_lists /data/tables /data/out/top3
    python -m rillet streams.stream_word_count /data/tables /data/out/word_counts --format csv

The first argument is ``<module>.<function>`` inside ``rillet.plans`` (for
example ``batch.lookup_default`` or ``streams.topic_ingest_table``); the
function is called with the session and the tables folder, and the returned
DataFrame is written to the output path.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from rillet.sources import files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rillet", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="<module>.<function> in rillet.plans, e.g. batch.top3_item_lists")
    parser.add_argument("tables_dir", help="folder with one Parquet file per input table")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)

    module_name, _, function_name = args.query.rpartition(".")
    module = importlib.import_module(f"rillet.plans.{module_name}")
    query = getattr(module, function_name)

    spark = SparkSession.builder.appName(f"rillet {args.query}").getOrCreate()
    result = query(spark, args.tables_dir)
    if args.format == "csv":
        files.write_csv(result, args.output, mode=args.mode)
    else:
        result.write.mode(args.mode).format(args.format).save(args.output)


if __name__ == "__main__":
    main()
