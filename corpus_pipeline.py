"""From raw documents to a training mix: the stages in order, each written before the next reads it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import jobs
from cartwheel.llm.tables import read_table, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("known languages", jobs.keep_known_languages),
    ("near duplicates", jobs.keep_one_of_each_group),
    ("benchmark decontamination", jobs.drop_contaminated),
    ("secrets", jobs.mask_secrets),
    ("source mix", jobs.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
