"""Convert raw documents to token IDs for training in five stages, each reading the previous stage's output.

Every stage processes full texts, accepts nulls in any column, preserves extra columns regardless of their names, and
returns empty output for empty input. Duplicate rows are treated identically until near-deduplication keeps only one.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit

from cohortlens.llm import bpe
from cohortlens.llm.decontamination import drop_contaminated
from cohortlens.llm.expressions import ROW_COLUMN, pack_row, unpack_row
from cohortlens.llm.language import identify_language, train_language_model
from cohortlens.llm.line_dedup import drop_boilerplate_lines
from cohortlens.llm.queries import read_vocabulary
from cohortlens.llm.simhash import drop_near_duplicates
from cohortlens.session import build_session, limit_arrow_batch_size
from cohortlens.sources.inputs import read_table, require_table, repartition_if_small
from cohortlens.storage.journal import RunJournal
from cohortlens.storage.tables import StoredTable
from cohortlens.storage.workspace import resolve_output_folder

# Keep Arrow batches small: tokenization nearly triples the data size, and earlier stages have filled the executor heap.
BATCH_MEGABYTES = 1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identification model on the documents' own labels, and drop the documents it rejects.

    Null texts and texts without letters are dropped, as are all rows if none is labeled. Remaining rows are unchanged.
    """
    limit_arrow_batch_size(spark, BATCH_MEGABYTES)
    classified_df = identify_language(
        pack_row(docs, text=col("text")), train_language_model(docs)
    )
    return classified_df.filter(~col("rejected")).select(f"{ROW_COLUMN}.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many pages of a source, and recompute ``n_chars``. No documents are dropped."""
    cleaned_df = drop_boilerplate_lines(
        pack_row(docs, text=col("text"), source=col("source"))
    )
    return unpack_row(
        cleaned_df, {"text": col("text"), "n_chars": length("text").cast("long")}
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster. Texts without words form one cluster."""
    limit_arrow_batch_size(spark, BATCH_MEGABYTES)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    limit_arrow_batch_size(spark, BATCH_MEGABYTES)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` (packed 32-bit integers), ``n_tokens`` and a ``decodes_back`` flag.

    A null text is treated as empty. Existing columns with these three names are overwritten.
    """
    limit_arrow_batch_size(spark, BATCH_MEGABYTES)
    encoded_df = bpe.round_trip(
        pack_row(docs, text=col("text")), read_vocabulary(spark)
    )
    output_cols = {
        "token_ids": col("token_ids"),
        "n_tokens": (length("token_ids") / 4).cast("long"),
        "decodes_back": col("decoded") == coalesce(col(ROW_COLUMN)["text"], lit("")),
    }
    return unpack_row(encoded_df, output_cols).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, and return the final stage's output.

    Each stage's output is written as a Parquet table named after the stage, in ``output_dir`` or a new folder under
    ``spark.checkpoint.dir``, and read back for the next stage. An interrupted run resumes with its unfinished
    stages, unless the inputs have changed. Extra columns are preserved, and empty input produces empty output.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    input_locations = [
        require_table(spark, sf_dir, name).location
        for name in ("documents", "benchmark")
    ]
    journal = RunJournal(output_folder / "pipeline_runs", input_locations)
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        table = StoredTable(output_folder / name)
        journal.run_as(name, lambda: table.replace(stage(spark, docs, sf_dir)))
        docs = table.read()
    journal.finish()
    return docs


def main() -> None:
    """Run the pipeline on the folders given on the command line, and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of the tables documents and benchmark"
    )
    parser.add_argument("output_dir", help="the folder for the stages' tables")
    args = parser.parse_args()
    tokenized_df = run(build_session(), args.data_dir, args.output_dir)
    tokenized_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
