"""Documents to training sequences: each stage takes the documents its predecessor kept."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import shared_path, stored
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_copies import link_near_copies
from tillroll.llm.packing import pack_documents, vocabulary_file
from tillroll.llm.secret_scan import redact, scan_secrets
from tillroll.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity, training_labels


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """(row, doc): every document with a number of its own. Ids may be null or repeat, and columns may have any name."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = fit_toxicity(docs, training_labels(spark, sf_dir))
    scored = score_toxicity(docs.select("text", F.struct("*").alias("doc")), model)
    return scored.where(F.col("toxicity") < THRESHOLD).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    rows = numbered(docs, "numbered")
    groups = link_near_copies(rows.select("row", "doc.text"), "row")
    return rows.join(groups.where("row = component_id").select("row"), "row").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    rows = numbered(docs, "numbered")
    found = scan_secrets(rows.select("row", "doc.text"), "row").where(F.size("spans") > 0)
    text = redact(F.col("doc.text"), F.col("spans"))
    changed = F.col("doc").withField("text", text).withField("n_chars", F.length(text).cast("long"))
    return (rows.join(found, "row", "left").select(F.when(F.col("spans").isNotNull(), changed).otherwise(F.col("doc")).alias("doc"))
            .select("doc.*"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    rows = numbered(docs, "numbered")
    copies = mix_sources(rows.select("row", "doc.text", "doc.source"), "row").where("copies > 0").select("row", "copies")
    return rows.join(copies, "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, in sequences of equal length."""
    return pack_documents(docs, vocabulary_file())


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("secrets", redact_secrets),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = shared_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
