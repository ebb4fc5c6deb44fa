"""Build packed training sequences from raw documents: filter, deduplicate, mask secrets, mix and pack.

Each stage's output is materialised as Parquet, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from morrowcast.llm.stages import (
    drop_duplicates,
    drop_low_quality,
    mask_secrets,
    mix,
    pack,
)
from morrowcast.llm.tables import materialise_shared
from morrowcast.queries.datasets import table

STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments with their token ids."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_shared(stage(spark, docs, sf_dir))
    return docs
