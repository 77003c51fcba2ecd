"""The corpus pipeline: documents in, cleaned and tokenised training documents out.

Each stage takes (spark, documents, folder of tables) and returns the documents it keeps;
the last adds their token ids. ``run`` writes every stage's result as Parquet in the
shared checkpoint folder before the next one reads it, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.llm import decontamination, jobs, pieces, quality, repeats, simhash
from entityflow.session import work_dir


#: Texts vary from a few bytes to very long ones; so many bytes at a time keep Python workers small.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def _bound_batches(spark: SparkSession) -> None:
    """Spark reads the setting when a stage's result is written, so it holds until ``run`` puts it back."""
    spark.conf.set(*BATCH_BYTES)


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality network does not reject."""
    _bound_batches(spark)
    score = quality.quality_score(F.col("text"), jobs.quality_network(spark, tables_dir))
    return docs.where(score >= quality.BAD_BELOW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    Rows without an id come after all others. Rows that repeat an id are told apart by their
    texts; of those that repeat both, one stays.
    """
    _bound_batches(spark)
    name = _free_name(docs, "name")
    own_name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("hash"))
    groups = simhash.near_duplicates(docs.select(own_name.alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(name))
    # The join deals rows out by name, so that its copies meet without another shuffle.
    return docs.withColumn(name, own_name).join(first, name, "left_semi").dropDuplicates([name]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings that an earlier document has; a document of which nothing is left goes.

    A cut may fall inside a character; the bytes left of it are dropped.
    """
    _bound_batches(spark)
    name = _free_name(docs, "cut")
    cut, found = repeats.without_repeats(docs, name, whole_characters=True), F.col(name)
    uncut = F.size(found["spans"]) == 0
    text = F.when(uncut, F.col("text")).otherwise(found["kept"].cast("string"))
    left = cut.where(uncut | (F.octet_length(found["kept"]) > 0)).withColumn("text", text)
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents of which benchmark passages cover a twentieth or more."""
    _bound_batches(spark)
    hits = decontamination.benchmark_hits(F.col("text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    name = _free_name(docs, "hits")
    return docs.withColumn(name, hits).where(~decontamination.is_contaminated(F.col(name))).select(docs.columns)


def add_piece_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text in ``ids`` (``ids_`` if the documents have such a column)."""
    _bound_batches(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    return docs.withColumn(_free_name(docs, "ids"), pieces.encode_pieces(F.col("text"), model))


STAGES = [
    ("quality", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("decontamination", drop_contaminated),
    ("token ids", add_piece_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table.

    Null and empty texts pass every stage that does not judge them poor; repeated rows leave one,
    other columns stay as they are, and no documents give no rows.
    """
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), work_dir(spark, "corpus")
    before = spark.conf.get(BATCH_BYTES[0])
    try:
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    finally:
        spark.conf.set(BATCH_BYTES[0], before)
    return docs
