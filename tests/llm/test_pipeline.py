"""The corpus pipeline from end to end on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.frames import documents


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    common = ["the", "of", "and", "to", "in", "that", "was", "with"]
    own = ["river", "stone", "winter", "market", "letter", "window", "garden", "morning", "teacher", "village", "answer", "colour"]
    return " ".join(rng.choice(common) if i % 2 else rng.choice(own) + rng.choice(["", "s", "side", "less"]) for i in range(n)) + "."


def test_clean_documents_are_packed_once_and_rejected_ones_are_not(spark, tmp_path):
    notice = "This line stands in very many of the documents and says nothing new."
    rows = [(i, f"{prose(i)}\n{notice}\n{prose(1000 + i, 40)}", "en") for i in range(60)]
    rows += [(60 + i, rows[i][1], "en") for i in range(10)]  # copies
    rows += [(80, "too short", "en"), (81, "spam spam " * 100, "en"), (82, None, "en"), (83, "", None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 60), 0) for i in [*range(0, 60, 2), 80, 81]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    places = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert sorted(places["doc_id"]) == list(range(60))
    ends = places["offset"] + places["length"]
    assert ends.max() <= 4096 and places.groupby("sequence_id")["length"].sum().equals(ends.groupby(places["sequence_id"]).max())
