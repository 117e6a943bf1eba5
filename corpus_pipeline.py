"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last returns their places in training
sequences.  Between stages the documents are stored as Parquet in the shared
folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.stages import (
    drop_common_lines,
    keep_good_documents,
    keep_identified_documents,
    keep_one_of_each_group,
    pack_sequences,
)
from linkrank.llm.storage import keep, read

STAGES = [
    ("quality rules", keep_good_documents),
    ("language identification", keep_identified_documents),
    ("line dedup", drop_common_lines),
    ("near-duplicate join", keep_one_of_each_group),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
