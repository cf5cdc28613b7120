"""Writers for published tables: Parquet, JSON records or CSV with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` to ``path``; the default mode replaces what an earlier run published there."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        # Keep padded text, line breaks and quotes as they are, and empty text apart from null.
        # Readers of such files need their multi-line option.
        writer = (
            writer.option("header", True)
            .option("quoteAll", True)
            .option("escape", '"')
            .option("nullValue", None)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    writer.format(fmt).save(path)
