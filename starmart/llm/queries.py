"""Jobs over a source folder: each reads whole tables and returns one row per document or dialogue."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, chat, contamination, credentials, jaccard, language, licenses, lm, quality, rules, toxicity
from starmart.llm.labelled import fold, labelled_sample
from starmart.llm.membership import rows_with_keys
from starmart.session import cut_lineage

#: Folds of five, the first of which is held out of training.
FOLDS = 5
#: The language model holds out the third of seven folds.
LM_FOLDS, LM_HELD_OUT = 7, 2
#: The language tagger holds out the second of three folds.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 3, 1
TOKENIZER_FILE = "word_bpe_49k.json"
LEAST_QUALITY = 0.3
LEAST_TOXICITY = 0.5


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table(spark, sf_dir, "documents").select("doc_id", "text")


def load_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """The lower-casing BPE tokenizer in `folder`, by default the one that TOKENIZER_DIR names."""
    return bpe.Tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def training_sample(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Labelled documents of the training folds, few enough to fit a model on."""
    return cut_lineage(labelled_sample(docs, labels.where(fold("doc_id", FOLDS) != 0), label))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of their decoding."""
    return bpe.round_trip_documents(_texts(spark, sf_dir), load_tokenizer()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and which items they come from."""
    found = contamination.find_contamination(_texts(spark, sf_dir), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "matches",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document from a classifier fitted on labels of the training folds."""
    docs = _texts(spark, sf_dir)
    model = quality.train_quality(training_sample(docs, _table(spark, sf_dir, "labels"), "quality"))
    return quality.score_quality(docs, model).select(
        "doc_id",
        (fold("doc_id", FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document states, with the licence sentences behind them."""
    return licenses.find_licenses(_texts(spark, sf_dir)).drop("text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document from a lexicon learned on labels of the training folds."""
    docs = _texts(spark, sf_dir)
    lexicon = toxicity.learn_lexicon(training_sample(docs, _table(spark, sf_dir, "labels"), "toxic"))
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id",
        (fold("doc_id", FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_TOXICITY).cast("int").alias("predicted"),
    )


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every dialogue rendered from each participant's side, with the spans to learn from."""
    return chat.render_perspectives(_table(spark, sf_dir, "conversations"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind and places, those in the plain text and all of them."""
    plain = F.filter("secrets", lambda s: s["depth"] == 0)

    def count(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return credentials.scan_documents(_texts(spark, sf_dir)).select(
        "doc_id",
        *map(count, credentials.KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule counts of every document, and whether it stays.

    Trusted text is that of all documents labelled as good.
    """
    docs = _texts(spark, sf_dir)
    good = rows_with_keys(docs, _table(spark, sf_dir, "labels").where("quality = 1"), "doc_id")
    ratios = rules.log_ratios(rules.count_ngrams(good), rules.count_ngrams(docs))
    return rules.apply_rules(docs, ratios).drop("text")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of every document's shingle set, and the group of near copies that it belongs to."""
    return jaccard.join_similar(_texts(spark, sf_dir), words=4, percent=85)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under word frequencies and under the attention model."""
    scored = lm.score_documents(_texts(spark, sf_dir), fold("doc_id", LM_FOLDS) != LM_HELD_OUT, load_tokenizer())
    return scored.withColumn("held_out", fold("doc_id", LM_FOLDS) == LM_HELD_OUT)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document from a word tagger fitted on the languages of the training folds."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    tagger = language.train_tagger(docs.where(~held_out))
    return language.tag_languages(docs.drop("lang"), tagger).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        F.size("language_spans").alias("n_spans"),
    )
