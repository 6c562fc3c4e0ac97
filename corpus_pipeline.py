"""From raw documents to encoded training text, in five stages.

Each stage is a function of (spark, docs, tables_dir) that returns a DataFrame. Its result is written
as Parquet and read again as the documents of the next stage, so a stage that fails can be run again
alone. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.mixing import mix_sources
from lotwatch.llm.ngram_join import one_per_group
from lotwatch.llm.pieces import encode_and_decode
from lotwatch.llm.quality import judge_quality
from lotwatch.llm.repeats import remove_repeats
from lotwatch.sources.tables import read_table
from lotwatch.sources.versions import scratch_folder


def _set_aside(docs: DataFrame) -> DataFrame:
    """The id and text of each document, and its other columns in a struct, where no result can replace them."""
    return docs.select("doc_id", "text", F.struct("doc_id", *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("own"))


def _put_back(rows: DataFrame, docs: DataFrame, *new: str) -> DataFrame:
    """The columns of ``docs``, of which text and those in ``new`` come from ``rows``."""
    return rows.select(*[c if c in ("text", *new) else F.col("own").getField(c).alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose text is like the trusted ones.

    Null, empty and very short texts go; repeated rows are judged alike.
    """
    judged = judge_quality(_set_aside(docs), read_table(spark, tables_dir, "labels"))
    return _put_back(judged.where("quality.kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, and every document without words."""
    return one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has. A null text stays null, and a text can become empty."""
    cut = remove_repeats(_set_aside(docs)).withColumn("n_chars", F.length("text").cast("long"))
    return _put_back(cut, docs, "n_chars")


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it, from not at all to twice. A null source is a source."""
    mix = mix_sources(docs).where("copies > 0")
    return mix.select("row", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The vocabulary pieces of every document; none for a null or empty text."""
    return encode_and_decode(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the result of the last."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
