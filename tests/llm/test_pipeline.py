"""The pipeline over a small folder of tables."""

import corpus_pipeline
from listinglens.llm.common import read_table


def _run(spark, folder):
    kept = {}
    docs = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept[name] = docs
    return kept


def test_stages_narrow_odd_documents(spark, odd):
    given = read_table(spark, odd, "documents")
    kept = _run(spark, odd)
    for before, after in zip(["toxicity", "quality"], ["quality", "near_duplicates"]):
        assert kept[after].columns == given.columns and kept[after].exceptAll(kept[before]).isEmpty()
    ids = {r.doc_id for r in kept["near_duplicates"].collect()}
    assert 0 < len(ids) and {r.doc_id for r in kept["packing"].collect()} == ids == {r.doc_id for r in kept["mixing"].collect()}


def test_empty_tables(spark, odd, out_dir):
    for name in ("documents", "labels"):
        read_table(spark, odd, name).where("false").write.parquet(f"{out_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, out_dir).count() == 0
