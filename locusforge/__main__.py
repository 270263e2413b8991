"""Command line of the annotation jobs.

``python -m locusforge run <tables folder> <output folder>`` writes every output for every
catalogued block, ``refresh`` annotates the blocks without a finished output, ``collate``
appends annotated files to one table, and ``preview`` shows the first rows of a table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from locusforge.operators.reshape import preview
from locusforge.plans.collation import append_files
from locusforge.plans.outputs import write_all_outputs
from locusforge.plans.records import refresh_blocks
from locusforge.session import build_session


def _parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--master", default="local[*]")
    shared.add_argument("--shuffle-partitions", type=int, default=200)
    shared.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints and work tables, used when the "
                             "session does not already name one in spark.checkpoint.dir")
    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    rules.add_argument("--edge-elements", action="store_true",
                       help="also flag elements that reach a block's first or last variant")
    rules.add_argument("--collapse", action="store_true",
                       help="merge the rows a variant splits into into one row")
    rules.add_argument("--count-type", default="int",
                       help="type of the track count columns (tinyint, int or bigint)")

    parser = argparse.ArgumentParser(prog="locusforge", description="Annotate variant blocks.")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("run", parents=[shared, rules],
                              help="write every output; a stopped run goes on where it left off")
    run.add_argument("out", help="folder to write the outputs into")
    run.add_argument("--edition", default="",
                     help="name of this state of the input tables; a new one builds everything anew")
    refresh = commands.add_parser("refresh", parents=[shared, rules],
                                  help="annotate the blocks without a finished output")
    refresh.add_argument("out", help="folder of annotated blocks, such as a run prints as 'blocks'")
    collate = commands.add_parser("collate", parents=[shared],
                                  help="append annotated files of one schema to one table")
    collate.add_argument("files", nargs="+", help="Parquet files to append")
    collate.add_argument("out", help="folder to write the table into")
    first = commands.add_parser("preview", parents=[shared], help="show the first rows of a table")
    first.add_argument("table", help="Parquet file or folder with the columns chrom and start")
    first.add_argument("-n", type=int, default=5, help="number of rows")
    return parser


def main(arguments: list[str] | None = None) -> None:
    args = _parser().parse_args(arguments)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir() and not spark.conf.get(
            "spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    run_command(spark, args)
    spark.stop()


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Do what the parsed arguments ask for, and print where the result lies."""
    if args.command == "preview":
        preview(spark.read.parquet(args.table), args.n).show(args.n, truncate=False)
    elif args.command == "collate":
        print(f"{append_files(spark, args.files, args.out).count()} rows\t{args.out}")
    else:
        rules = {"edge_elements": args.edge_elements, "collapse": args.collapse,
                 "count_type": args.count_type}
        if args.command == "refresh":
            new = refresh_blocks(spark, args.tables, args.out, **rules)
            print(f"{new.select('block').distinct().count()} blocks annotated\t{args.out}")
        else:
            paths = write_all_outputs(spark, args.tables, args.out, edition=args.edition, **rules)
            for name, path in paths.items():
                print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
