"""The stages from documents to training sequences, on small made-up texts."""

from __future__ import annotations

from pathlib import Path

import corpus_pipeline
from perpflow.sources.tables import shared_root


def test_only_the_results_of_the_stages_stay_on_disk(spark, tmp_path):
    good = " ".join(f"word{i}" for i in range(90))
    texts = [good, good, good.replace("word3 ", ""), "too short", None, good.replace("word", "other")]
    rows = [(i, text, f"s{i % 2}") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    runs = Path(shared_root(spark).removeprefix("file:")) / "perpflow-runs"
    before = set(runs.glob("*"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row["doc_id"] for row in packed} == {0, 5}
    assert sum(row["length"] for row in packed) == sum(len(row["ids"]) for row in packed)
    left = sorted(folder.name.rsplit("-", 1)[0] for folder in set(runs.glob("*")) - before)
    assert left == sorted(name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES)
