import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_a_stopped_run_goes_on_after_its_last_finished_stage(monkeypatch, spark, data_dir, tmp_path):
    source, stages = f"{data_dir}/sf0.001", corpus_pipeline.STAGES

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], stop), stages[4]])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, source, str(tmp_path))
    (tmp_path / stages[3][0] / "0").mkdir(parents=True)  # as a job leaves it that is stopped while it writes

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*((name, stop) for name, _ in stages[:3]), *stages[3:]])
    packed = corpus_pipeline.run(spark, source, str(tmp_path))

    before, after = (spark.read.parquet(str(tmp_path / stages[k][0] / str(at))) for k, at in ((2, 0), (3, 1)))
    documents = spark.read.parquet(f"{source}/documents.parquet")
    assert before.columns == after.columns == documents.columns
    assert 0 < after.count() <= before.count() < documents.count()
    # Every document that was kept is packed whole, and no other.
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in after.select("doc_id").collect()}
    pieces = packed.groupBy("doc_id").agg(F.sum(F.octet_length("ids") / 4).alias("held"), F.max("doc_tokens").alias("whole"))
    assert pieces.where("held != whole").isEmpty()
