"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it kept, stored as Parquet, so a lost
executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.language import identify_languages
from rankflow.llm.packing import pack_documents
from rankflow.llm.queries import TOKENIZER, fit_languages_on, fit_toxicity_on
from rankflow.llm.simhash import keep_one_per_group
from rankflow.llm.token_ids import read_tokenizer
from rankflow.llm.toxicity import score_toxicity
from rankflow.session import materialize


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """Rows of ``docs`` that pass a condition on the columns that ``judge`` adds.  All other
    columns but the text are renamed meanwhile, so that none is replaced."""
    own = [c if c == "text" else f"own_{i}" for i, c in enumerate(docs.columns)]
    return judge(docs.toDF(*own)).where(condition).select(*own).toDF(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str, wanted: Collection[str] | None = None) -> DataFrame:
    """Keeps documents in a wanted language, by default any that was learned.  Null and
    empty texts and those without a letter go."""
    models = fit_languages_on(docs)
    languages = [name for name in models.languages if wanted is None or name in wanted]
    return _kept(docs, lambda rows: identify_languages(rows, models), F.col("lang_pred").isin(languages))


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    model = fit_toxicity_on(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _kept(docs, lambda rows: score_toxicity(rows, model), F.col("toxicity") < 0.5)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_per_group(docs, words=4, distance=4)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into sequences of 4,096 tokens, ready to train on."""
    return pack_documents(docs, read_tokenizer(TOKENIZER), end_id=2, with_ids=True)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", no_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
