"""Run a corpus job over a dataset folder, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playmart.llm import jobs
from playmart.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.quality_sample,
        jobs.exact_duplicates,
        jobs.near_duplicates,
        jobs.deduplicated_lines,
        jobs.document_fingerprints,
        jobs.language_model_scores,
        jobs.mixed_sources,
        jobs.balanced_shards,
        jobs.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="playmart.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    JOBS[args.job](
        spark or build_session(metastore=False), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
