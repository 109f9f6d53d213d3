"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a table; every stage but the last returns
the columns of ``docs``. Stages run one after another on stored tables, so a run that loses
executors repeats only part of one stage. ``folder`` holds the tables ``documents`` and
``labels``.
"""

from pyspark.sql import DataFrame, SparkSession

from campusflow.llm import importance, line_dedup, mixing, near_dedup, packing, tokens
from campusflow.llm.staging import stored
from campusflow.tables import load


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that importance resampling rejects."""
    return importance.select_quality(docs, load(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later repeats of passages, and documents that consist of such repeats only."""
    return line_dedup.delete_repeats(docs).where("NOT emptied").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.keep_one_of_each(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mix_sources(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    # Workers still hold memory of the stages before, so the encoder gets less, and they do not keep it.
    pieces = stored(packing.cut_documents(docs, tokens.default_tokenizer(), remembered=300_000, keep_encoder=False), "pieces")
    return packing.sequences(packing.pack(pieces))


STAGES = [
    ("quality classifier", quality),
    ("line dedup", repeated_passages),
    ("near dedup", near_duplicates),
    ("source mixing", mixture),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the table ``documents`` in ``folder``; returns the packed sequences."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
