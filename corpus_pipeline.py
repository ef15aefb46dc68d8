"""Pipeline from raw documents to packed training sequences, built on the `spendcast.llm` operators.

Every stage takes (spark, docs, sf_dir) and processes all rows of `docs`. All stages but the last return the
`documents` schema, dropping any extra columns. Empty input produces empty output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spendcast.llm.language import fit_language_model, filter_identified_documents
from spendcast.llm.minhash import drop_near_duplicates
from spendcast.llm.mixing import get_mixed_documents
from spendcast.llm.packing import split_into_pieces, pack_pieces
from spendcast.llm.pseudonyms import pseudonymize
from spendcast.llm.settings import MIX, get_pseudonym_key
from spendcast.llm.tables import DOCUMENT_COLUMNS, load_corpus
from spendcast.session import new_run_dir
from spendcast.sources import folders

# Upsampling would undo the deduplication, so approximate the target weights by downsampling to 80% of the words.
SINGLE_EPOCH_MIX = replace(MIX, corpus_share=0.8, max_epochs=1)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and set `lang` to its prediction, even where it was null.

    Drops documents whose language is uncertain or whose text is null or has no letters, and all documents if none is
    labelled. Long texts are not truncated, and duplicate rows are kept or dropped together.
    """
    return filter_identified_documents(docs, fit_language_model(docs)).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, comparing full texts, and deduplicate identical rows.

    Null and empty texts never match other documents. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in the full text with same-length pseudonyms. Null, empty and duplicate rows are all preserved."""
    return pseudonymize(docs, get_pseudonym_key()).select(*DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample whole documents according to `SINGLE_EPOCH_MIX`.

    Rows with no id or no words are dropped. A null language or source forms its own group, and duplicate rows are
    kept or dropped together.
    """
    return get_mixed_documents(docs, SINGLE_EPOCH_MIX).select(*DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, `sequence_id` and `offset`.

    Every row is packed in full, including duplicates. A null or empty text yields only the end-of-document token.
    """
    return pack_pieces(split_into_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Each stage writes Parquet that the next stage reads.

    Results are written under `output`, which defaults to a new run directory in the shared directory. Rerunning with
    the same `output` resumes an interrupted run after its last completed stage.
    """
    output = output or new_run_dir(spark, "corpus")
    docs = load_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        if not folders.list_completed_dirs(spark, stage_dir):
            stage(spark, docs, sf_dir).write.parquet(
                f"{stage_dir}/attempt-{len(folders.list_children(spark, stage_dir))}"
            )
        docs = spark.read.parquet(
            f"{stage_dir}/{folders.list_completed_dirs(spark, stage_dir)[0]}"
        )
    return docs
