"""Input tables for a text corpus. Each is stored in the data directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.sources.inputs import InputTable


class CorpusInput(InputTable):
    """An input table that is cast to its declared schema on read, since any tool may have written it."""

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table, selecting and casting the declared columns."""
        columns = (
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)
        )
        return spark.read.parquet(self.path(data_dir)).select(*columns)


DOCUMENTS = CorpusInput(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = CorpusInput("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = CorpusInput("benchmark", "item_id string, text string")
PAGES = CorpusInput("pages", "page_id bigint, url string, html string")
EMBEDDINGS = CorpusInput("embeddings", "vec_id bigint, embedding array<double>")
