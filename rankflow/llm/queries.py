"""One job per operator over a folder of tables: ``(spark, tables_folder)``.

Each job names the parameters it runs with in production and returns its whole
result.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.embedding_links import link_embeddings
from rankflow.llm.language import LanguageModels, fit_languages, identify_languages
from rankflow.llm.packing import pack_documents
from rankflow.llm.samples import id_remainder, labelled_sample
from rankflow.llm.secret_scan import PATTERNS, find_secrets
from rankflow.llm.sentence_pieces import encode_and_decode
from rankflow.llm.sharding import shard_documents
from rankflow.llm.simhash import group_near_duplicates
from rankflow.llm.token_files import read_token_files, write_token_files
from rankflow.llm.token_ids import read_tokenizer
from rankflow.llm.topk_search import top_k
from rankflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from rankflow.llm.url_rules import judge_urls, parse_rules
from rankflow.session import checkpoint_dir, materialize

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 4,096 tokens, a row per piece."""
    return pack_documents(_table(spark, folder, "documents"), read_tokenizer(TOKENIZER), end_id=2)


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 40 equal shards, with their place in the shard."""
    return shard_documents(_table(spark, folder, "documents"), [1.0] * 40)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to a new file set under the shared
    checkpoint folder and reads each document's place and digest from it."""
    root = checkpoint_dir(spark)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{root.rstrip('/')}/token-files/{uuid.uuid4().hex}"
    write_token_files(_table(spark, folder, "documents"), path, read_tokenizer(TOKENIZER), end_id=1)
    return read_token_files(spark, path)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their SimHash over four-word shingles and the group
    that links of at most four differing bits put them in."""
    return group_near_duplicates(_table(spark, folder, "documents"), words=4, distance=4)


def fit_toxicity_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The production toxicity model: fitted on up to 2,000 toxic and 4,000 clean
    texts of at most 3,500 bytes, four fifths of the ids being eligible."""
    marks = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    size = F.octet_length("text")
    ids = docs.where((id_remainder(F.col("doc_id"), 5) != 0) & (size > 0) & (size <= 3_500)).select("doc_id").join(marks, "doc_id")
    first = lambda label, rows: ids.where(F.col("_toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # Ids are chosen first, so that only the chosen texts leave the place where they lie.
    chosen = first(1, 2_000).union(first(0, 4_000)).distinct()
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return fit_toxicity(labelled_sample(texts, "_toxic", per_label=4_000, max_bytes=3_500))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is kept from learning."""
    docs = _table(spark, folder, "documents")
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity_on(docs, _table(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        F.coalesce(id_remainder(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def fit_languages_on(docs: DataFrame) -> LanguageModels:
    """The production language models: fitted on up to 300 texts of at most 20,000
    bytes per language, three quarters of the ids being eligible."""
    eligible = docs.where(id_remainder(F.col("doc_id"), 4) != 2)
    return fit_languages(labelled_sample(eligible, "lang", per_label=300, max_bytes=20_000))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the ids is kept from learning."""
    docs = _table(spark, folder, "documents")
    found = identify_languages(docs.select("doc_id", "text"), fit_languages_on(docs))
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


#: The rules that URLs are judged by unless others are given.
URL_RULES = Path(__file__).with_name("url_rules.txt")


def url_verdicts(spark: SparkSession, folder: str, rules: Path = URL_RULES) -> DataFrame:
    """Whether each stored page's URL is allowed or blocked, and by which rule of the
    file ``rules``."""
    return judge_urls(_table(spark, folder, "pages"), parse_rules(rules.read_text("utf-8")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all vectors, of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings with their links at a cosine of 0.9 or more."""
    return link_embeddings(_table(spark, folder, "embeddings"), threshold=0.9)


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every whole document, and the text decoded from them."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return encode_and_decode(_table(spark, folder, "documents"), model)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every whole document: counts by known pattern, a digest of their
    places, and the places (``kind:start:end``) of all secrets."""
    found = find_secrets(_table(spark, folder, "documents"))
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    places = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(places(of_kind(*PATTERNS)).cast("binary"), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
