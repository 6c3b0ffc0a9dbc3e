from corpus_pipeline import STAGES

from tests.llm.rows import texts


def test_stages_keep_clean_documents_and_take_effect(spark, tmp_path):
    """Each stage gets what the one before it kept; labels are made up."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, None, "s", None) for i, t in dict(texts()).items()]
    folder = str(tmp_path)
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 0) for i, *_ in rows], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = {}
    for name, stage in STAGES:
        docs = stage(spark, docs, folder)
        kept[name] = {r[0] for r in docs.select("doc_id").collect()}
        assert name == "packing" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert kept["toxicity"] == {i for i, *_ in rows}
    assert not kept["exact_dedup"] & {120, 121, 122, 123, 124, 20, 21, 22, 23, 24}  # copies; the longer one stays
    assert len(kept["toxicity"]) - len(kept["exact_dedup"]) == 13
    assert kept["near_dedup"] <= kept["exact_dedup"]
    assert kept["packing"] == kept["repeated_passages"] == kept["near_dedup"]
