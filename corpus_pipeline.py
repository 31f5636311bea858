"""Corpus pipeline: toxicity filtering, near-deduplication, PII redaction, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last return the ``documents`` columns and pass extra columns through unchanged, regardless of
their names. Every stage processes full texts of any length and returns an empty DataFrame for
empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from labcohort.llm.bpe import encode_documents
from labcohort.llm.mixing import mix_documents
from labcohort.llm.near_duplicates import drop_near_duplicates
from labcohort.llm.personal_data import redact_personal_data
from labcohort.llm.queries import read_table, training_labels
from labcohort.llm.toxicity import fit_toxicity
from labcohort.storage.files import Folder
from labcohort.storage.scratch import (
    TemporaryFolder,
    new_scratch_location,
    staging_scope,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled ones in ``sf_dir``.

    If there are no labels, no rows are dropped. Predictions depend only on the text, so duplicates
    are all kept or all dropped. Null text is treated as an empty string.
    """
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return model.drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep all rows with the smallest document ID in each near-duplicate cluster.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles.
    Rows with a null ID, or null or blank text, are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text changes.

    All rows are kept, including duplicates. Nulls and texts without PII are unchanged.
    """
    return redact_personal_data(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones, and sort the documents into training order.

    Upsampled documents keep their ID, and rows with the same ID and source are sampled together.
    A null source is treated as its own source, null text counts as zero tokens, and ties are
    broken by ID.
    """
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into ``doc_id``, ``n_tokens`` and ``ids``.

    Rows without text have no token IDs.
    """
    return encode_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, *, resume: bool = False
) -> DataFrame:
    """Run the pipeline on the ``documents`` table, checkpointing each stage's output to Parquet.

    Outputs are stored by stage name under ``output``, or by default in a scratch location that
    lasts as long as the application. Each is written to a temporary directory and moved into place
    once complete. With ``resume``, an interrupted run on the same corpus skips its completed
    stages. Any other existing table at a stage's output path raises ``FileExistsError``; nothing
    is overwritten.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = Folder(spark, output or new_scratch_location(spark))
    for name, stage in STAGES:
        resume = resume and folder.exists(f"{name}/_SUCCESS")
        if not resume:
            if folder.exists(name):
                raise FileExistsError(folder / name)
            with staging_scope(spark), TemporaryFolder(
                spark, folder.location
            ) as temp_folder:
                stage(spark, docs, sf_dir).write.parquet(temp_folder / name)
                folder.move(f"{temp_folder.name}/{name}", name)
        docs = spark.read.parquet(folder / name)
    return docs
