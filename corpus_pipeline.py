"""Preparing a text corpus for training, in five stages.

Quality rules and toxicity drop documents, near-duplicates are reduced to one document per group,
the sources are mixed to their target weights, and the mix is encoded into pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferryman.llm.minhash import deduplication_stage
from ferryman.llm.mixing import mixing_stage
from ferryman.llm.quality import quality_stage
from ferryman.llm.segmentation import segmentation_stage
from ferryman.llm.text import landed, read_documents
from ferryman.llm.toxicity import toxicity_stage

STAGES = [
    ("quality rules", quality_stage),
    ("toxicity", toxicity_stage),
    ("near-duplicates", deduplication_stage),
    ("source mix", mixing_stage),
    ("sampled pieces", segmentation_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to the documents; each one reads what the last one wrote."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = landed(spark, stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
