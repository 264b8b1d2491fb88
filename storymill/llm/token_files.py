"""Store a corpus as token ids in Parquet list columns, optimized for selective reads.

``tokens/`` holds one row per document, sorted by ``doc_id`` within and across files. Row groups and pages are
kept small, and Parquet statistics and page indexes cover the sorted columns ``doc_id`` and ``part_offset``.
Predicate pushdown on either column therefore skips row groups and pages of the token column, and metadata-only
queries prune it entirely. ``manifest/`` has one row per file with its starting token offset. It is written
last, so its presence marks the corpus as complete.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit, struct, xxhash64
from pyspark.sql.types import StructType

from storymill.llm.frames import (
    eager_shuffle_cleanup,
    select_id_and_text,
    compute_partition_offsets,
)
from storymill.llm.tokenizing import PART_BYTES, Vocabulary, sort_and_tokenize
from storymill.session import create_report_df

_ROWS_SCHEMA = (
    "doc_id long, part int, part_offset long, n_tokens long, tokens array<int>"
)
_MANIFEST_SCHEMA = "part int, part_start long, part_tokens long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Size and encoding settings for the Parquet files.

    ``dictionary`` bit-packs each id to the width needed for a row group's vocabulary and suits text.
    ``delta`` stores differences between consecutive ids and suits mostly ascending ids.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    text_bytes_per_file: int = PART_BYTES
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10

    def writer_options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": "1",
            # The v2 writer delta-encodes every integer column that is not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#tokens.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            # Rows are large and vary in length, so check sizes more often than Parquet does by default.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "16",
        }


@dataclass(frozen=True)
class TokenFiles:
    """A tokenized corpus stored under ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        vocabulary: Vocabulary,
        layout: TokenFileLayout = TokenFileLayout(),
    ) -> "TokenFiles":
        """Tokenize each full text, append the EOS token and write the ids. Never overwrites an existing corpus.

        Each row is one document. Null or empty text yields only the EOS token. Null ids sort first, and ties on
        ``doc_id`` are broken by a hash of the text. Other columns are ignored. Empty input produces an empty
        corpus.
        """
        spark = docs.sparkSession
        files = cls(spark, path)
        options = layout.writer_options()
        sort_keys = ["doc_id", xxhash64("text")]
        tokens_df = sort_and_tokenize(
            select_id_and_text(docs),
            sort_keys,
            vocabulary,
            False,
            layout.text_bytes_per_file,
        )
        with eager_shuffle_cleanup(spark):
            tokens_df.write.options(**options).parquet(f"{path}/tokens")
        token_counts = dict(
            files._rows().groupBy("part").agg(F.sum("n_tokens")).collect()
        )
        manifest = [
            (part, start, token_counts[part])
            for part, start in compute_partition_offsets(token_counts.items()).items()
        ]
        create_report_df(
            spark, manifest, StructType.fromDDL(_MANIFEST_SCHEMA)
        ).coalesce(1).write.parquet(f"{path}/manifest")
        return files

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``tokens``."""
        return self._placed(self._rows())

    def metadata(self) -> DataFrame:
        """Return document metadata without reading the ``tokens`` column."""
        return self.documents().drop("tokens")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``tokens`` for the global token range ``[start, stop)``.

        Matching rows are found from the metadata, so only their token pages are read.
        """
        overlaps = (col("part_start") < stop) & (
            col("part_start") + col("part_tokens") > start
        )
        first_part, last_part = (
            self._manifest().where(overlaps).agg(F.min("part"), F.max("part")).first()
        )
        tokens_df = self._rows().where(
            col("part").between(lit(first_part), lit(last_part))
        )
        slice_start = greatest("start", lit(start))
        slice_stop = least(col("start") + col("n_tokens"), lit(stop))
        row_key = struct("part", "part_offset")
        matching_df = self._placed(tokens_df, "part", "part_offset").where(
            slice_start < slice_stop
        )
        min_key, max_key = matching_df.agg(F.min(row_key), F.max(row_key)).first()
        if min_key:
            meets_lower_bound = (col("part") > min_key.part) | (
                col("part_offset") >= min_key.part_offset
            )
            meets_upper_bound = (col("part") < max_key.part) | (
                col("part_offset") <= max_key.part_offset
            )
            tokens_df = tokens_df.where(meets_lower_bound & meets_upper_bound)
        tokens = F.slice(
            "tokens",
            (slice_start - col("start") + 1).cast("int"),
            (slice_stop - slice_start).cast("int"),
        )
        return (
            self._placed(tokens_df)
            .where(slice_start < slice_stop)
            .select("doc_id", slice_start.alias("start"), tokens.alias("tokens"))
        )

    def _placed(self, tokens_df: DataFrame, *extra_cols: str) -> DataFrame:
        # The manifest is safe to broadcast at 20 bytes per file: 16 MB for 100 TB of text at the default file size.
        start = col("part_start") + col("part_offset")
        joined_df = tokens_df.join(broadcast(self._manifest()), "part")
        return joined_df.select(
            "doc_id", start.alias("start"), "n_tokens", "tokens", *extra_cols
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_ROWS_SCHEMA).parquet(f"{self.path}/tokens")

    def _manifest(self) -> DataFrame:
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")
