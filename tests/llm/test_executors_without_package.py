"""The corpus queries on executors that can't import this package."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])  # for the driver alone
from pyspark.sql import SparkSession
from runledger.llm import queries
import corpus_pipeline

spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", sys.argv[3]).getOrCreate())
for query in (queries.page_texts, queries.contaminated_documents, queries.exact_duplicates, queries.near_duplicates, queries.archived_pages,
              queries.shard_documents, queries.token_totals, queries.mix_sources, queries.document_languages, queries.license_texts,
              queries.common_phrases, queries.embedding_clusters, corpus_pipeline.run):
    query(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
    print("done", query.__name__)
"""


def test_queries_run_where_only_the_driver_has_the_package(sf0001, tmp_path):
    root = Path(__file__).resolve().parents[2]
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH" and not k.startswith(("SPARK_", "PYSPARK_"))}
    (tmp_path / "script.py").write_text(SCRIPT)
    done = subprocess.run(
        [sys.executable, "script.py", str(root), sf0001, str(tmp_path / "shared")], cwd=tmp_path, env=environment, capture_output=True, text=True,
        timeout=600, check=False,
    )
    assert done.stdout.count("done") == 13, done.stderr[-3000:]
