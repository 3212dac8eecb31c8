"""Run one job from the command line.

    python -m keyledger JOB DATA_DIR [--out PATH] [--format parquet|json|csv] [--show N]

Without ``--out`` the first rows are printed; with it the result is written to a new
folder (an existing folder is an error).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from keyledger.jobs import JOBS


def flat_for_csv(df):
    """``df`` with array, map and struct columns rendered as JSON text, which CSV can hold."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import ArrayType, MapType, StructType

    nested = (ArrayType, MapType, StructType)
    return df.select(
        *[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name) for f in df.schema.fields]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m keyledger", description="Run a keyledger job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding one Parquet table per input name")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"keyledger-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        if args.format == "csv":
            result = flat_for_csv(result)
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
