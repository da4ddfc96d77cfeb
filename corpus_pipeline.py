"""Turn raw documents into a deduplicated, mixed and tokenized training corpus.

Run all stages with `run(spark, data_dir)`, or call the functions in STAGES one by one; each
takes the documents that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from isobar.llm.common import stored, table, unused_name
from isobar.llm.language import UNDETERMINED, identify, learn_languages
from isobar.llm.mixing import mix_sources
from isobar.llm.near_copies import group_near_copies
from isobar.llm.pieces import encode_documents
from isobar.llm.repeats import cut_repeats


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without text or without any letter.

    This is the whole rule: a text with letters stays whatever language is predicted and however
    low its score, also if its language is none of the learned ones.
    """
    language = unused_name(docs, "language")
    found = identify(docs, learn_languages(docs), into=language)
    return found.where(F.col(f"{language}.lang_pred") != UNDETERMINED).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group that shares four fifths of its five-word shingles.

    It is the row with the smallest doc_id, or without any id if all lack one; hashes of the text
    and of the whole row decide between rows of one id.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"), F.xxhash64(*docs.columns).alias("all"))
    numbered = docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row"), place.alias("place"))
    numbered = stored(numbered, "numbered-documents")
    groups = group_near_copies(numbered.select("row", "doc.text"), doc_id="row").select(F.col("doc_id").alias("row"), "component_id")
    members = numbered.select("row", "place").join(groups, "row")
    kept = members.groupBy("component_id").agg(F.min(F.struct("place", "row")).alias("first")).select("first.row")
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur elsewhere, too, out of every text."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))  # tells texts without an id apart
    named, repeats = unused_name(docs, "key"), unused_name(docs, "repeats")
    cut = cut_repeats(docs.withColumn(named, key), doc_id=named, into=repeats, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col(f"{repeats}.kept").cast("string"))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or skip documents so that small sources get a larger share, in random order."""
    return mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every text, checked by decoding."""
    return encode_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("MinHash near-dedup", drop_near_copies),
    ("suffix-array dedup", drop_repeated_passages),
    ("mixing sources to target weights", mix_by_source),
    ("SentencePiece encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus of the documents table; every stage's result is stored before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
