"""The corpus pipeline: from raw documents to token ids.

Each stage reads what its predecessor kept, as Parquet files: an executor or
a run that is lost costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breakline.llm.bpe import encode_corpus
from breakline.llm.decontamination import drop_leaks
from breakline.llm.quality import keep_good_documents
from breakline.llm.secret_scan import redact_secrets
from breakline.llm.simhash import drop_near_duplicates
from breakline.session import new_work_dir

STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secret redaction", redact_secrets),
    ("token encoding", encode_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's rows."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        written = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
