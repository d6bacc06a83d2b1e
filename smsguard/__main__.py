"""Train or evaluate the classifier on labelled CSV files.

``python -m smsguard train CSV MODEL`` fits on 80% of the usable lines, saves
the model and prints the metrics of the rest; ``python -m smsguard evaluate
MODEL CSV`` prints the metrics of a saved model on all usable lines. With
``--out FOLDER`` they are also written there as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from smsguard.plans.training_jobs import evaluate_model_folder, train_on_lines
from smsguard.sources.csv_lines import read_files
from smsguard.sources.tables import stored


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="smsguard", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    for job, first, second in (("train", "csv", "model"), ("evaluate", "model", "csv")):
        command = jobs.add_parser(job)
        command.add_argument(first)
        command.add_argument(second)
        command.add_argument("--out")
    chosen = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("smsguard").getOrCreate()
    result = (train_on_lines(read_files(spark, chosen.csv), chosen.model) if chosen.job == "train"
              else evaluate_model_folder(spark, chosen.model, chosen.csv))
    if chosen.out:
        result = stored(result, chosen.out)
    for name, value in result.first().asDict().items():
        print(f"{name}\t{value}")


if __name__ == "__main__":
    main()
