"""Plain text outputs, such as the VWAP report."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Write a one-column text frame as text files (one line per row).

    ``files`` caps the number of output files for small reports; left unset,
    each task writes its own part so large outputs stay parallel.  An existing
    ``path`` is an error unless ``mode`` says otherwise.
    """
    out = lines.coalesce(files) if files else lines
    out.write.mode(mode).text(path)
