"""The corpus pipeline stage by stage, each result checked against its stage's input."""

from pyspark.sql import functions as F

import corpus_pipeline
from starweave.llm.decontaminate import contamination
from starweave.llm.jaccard_join import similar_documents
from starweave.plans.storage import materialize


def test_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    kept = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        last = list(kept.values())[-1]
        kept[name] = materialize(stage(spark, last, small_dir), "test")
        assert set(docs.columns) <= set(kept[name].columns)
    ids = {name: [r[0] for r in rows.select("doc_id").collect()] for name, rows in kept.items()}

    labels = spark.read.parquet(f"{small_dir}/labels.parquet").select("doc_id", "quality").collect()
    good, bad = ([r["doc_id"] for r in labels if r["quality"] == q] for q in (1, 0))
    stays = set(ids["quality"])
    assert sum(i in stays for i in good) > 0.8 * len(good)
    assert sum(i in stays for i in bad) < 0.3 * len(bad)

    groups = similar_documents(kept["quality"]).select("component_id").distinct().collect()
    assert sorted(ids["near duplicates"]) == sorted(r[0] for r in groups)

    dirty = {r[0] for r in contamination(kept["near duplicates"], benchmark).where("contaminated").select("doc_id").collect()}
    assert sorted(ids["decontamination"]) == sorted(set(ids["near duplicates"]) - dirty)

    assert set(ids["mixture"]) <= set(ids["decontamination"])
    assert max(ids["mixture"].count(i) for i in set(ids["mixture"])) <= 2
    assert sorted(ids["shards"]) == sorted(ids["mixture"])
    shards = kept["shards"].groupBy("text").agg(F.min("shard").alias("least"), F.max("shard").alias("most"))
    assert shards.where("least <> most or least < 0 or most > 15 or least is null").isEmpty()
