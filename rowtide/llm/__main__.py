"""Run a built-in corpus job on a data folder and write its result as a Parquet table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rowtide.llm import queries
from rowtide.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_scores,
        queries.source_mix,
        queries.simhash_groups,
        queries.stored_token_ids,
        queries.nearest_embeddings,
        queries.training_chats,
        queries.secret_spans,
        queries.language_model_scores,
        queries.benchmark_leaks,
        queries.token_length_sums,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rowtide.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS, metavar="JOB", help="one of: %(choices)s")
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--out", required=True, help="new folder for result, and for any store"
    )
    settings = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    job = JOBS[settings.job]
    job_kwargs = (
        {"out": f"{settings.out}/store"} if job is queries.stored_token_ids else {}
    )
    job(spark, settings.data, **job_kwargs).write.parquet(f"{settings.out}/result")


if __name__ == "__main__":
    main()
