"""Documents that have columns with the names the pipeline's stages use."""

from pyspark.sql import functions as F

from saleboard.llm.decontamination import without_benchmark
from saleboard.llm.language_id import in_known_language
from saleboard.llm.near_duplicates import one_per_group

NAMES = ("_row", "_key", "_id", "_kept_id", "_kept_key", "row", "key", "_ROW_")


def test_stages_keep_columns_of_any_name(spark, prose):
    texts = [prose(40, k) for k in range(12)] + [prose(40, 3), prose(40, 3)]
    rows = [(k, x, "en", "a") for k, x in enumerate(texts)] + [(13, texts[13], "en", "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    documents = documents.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in NAMES})
    benchmark = spark.createDataFrame([(1, texts[5])], "item_id long, text string")
    for stage, ids in (
        (in_known_language, [*range(14), 13]),
        (one_per_group, list(range(12))),
        (lambda x: without_benchmark(x, benchmark), [k for k in [*range(14), 13] if k != 5]),
    ):
        kept = stage(documents)
        assert kept.columns == documents.columns
        found = kept.orderBy("doc_id").collect()
        assert [r.doc_id for r in found] == ids
        assert all(r[c] == f"{c}{r.doc_id}" for r in found for c in NAMES)
