"""Helpers for inspecting shuffles in the physical plans of stored table writes."""

import re

from pyspark.sql import DataFrameWriter


def record_shuffles(monkeypatch, capsys):
    """Return a list that accumulates the column names of each shuffle planned for subsequent Parquet writes."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain("formatted")
        for columns in re.findall(
            r"\) Exchange\s+Input \[\d+\]: \[(.*)\]", capsys.readouterr().out
        ):
            shuffles.append(re.findall(r"(\w+)#\d+", columns))
        return original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return shuffles
