"""Making a training corpus from a table of documents, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which
:func:`run` writes as Parquet and hands to the next.  All but the last return
the columns of the documents they get.  Rows are told apart by their whole
content, so that ids may be null or shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstats import session
from clipstats.llm import bpe, mixing, passages, perplexity, simhash
from clipstats.llm.samples import row_key
from clipstats.sources.tables import read_table


def keyed(docs: DataFrame) -> DataFrame:
    """``row, doc``: each document whole, with its key; so its columns may have any names."""
    return docs.select(row_key(docs).alias("row"), F.struct("*").alias("doc"))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text rules and lie in their language's perplexity band.

    A null or empty text has no words and goes; an empty table stays empty.
    """
    rows = keyed(docs)
    judged = perplexity.judge(rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.lang"))
    return rows.join(judged.where("kept").select(F.col("doc_id").alias("row")), "row", "left_semi").select("doc.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, one without id only if none has any.

    Null and empty texts are one group; an empty table stays empty.
    """
    rows = keyed(docs)
    found = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), width=3, distance=3)
    groups = found.groupBy(F.col("doc_id").alias("row")).agg(F.min("component_id").alias("group"))
    order = F.struct(F.col("doc.doc_id").isNull().alias("without"), "doc.doc_id", "row")
    first = rows.select("row", order.alias("order")).join(groups, "row").groupBy("group").agg(F.min("order").alias("first"))
    # Equal rows share a key, and one of them is enough.
    return rows.join(first.select("first.row"), "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 13 words or more that earlier ones hold.

    A text that loses nothing stays as it is; a document that loses every
    word goes.
    """
    others = F.struct(*[name for name in docs.columns if name not in ("doc_id", "text")])
    rows = docs.select("doc_id", "text", others.alias("others"))
    left = passages.drop_earlier_passages(rows, window=13, carried=("others",), spaced=False)
    left = left.where("n_removed = 0 or text <> ''").select("doc_id", "text", "others.*")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn from the sources by weight; one taken again appears again."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and ``ids``: each text as token ids, ready for training."""
    return bpe.encode(docs)


STAGES = [
    ("quality rules", good_quality),
    ("SimHash near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("token ids", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents stored in ``folder`` and return the last one's table."""
    work = session.new_work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
