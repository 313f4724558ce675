"""Options of the database connectors, without a database, and what the previews show."""

from __future__ import annotations

from quayside.sinks.jdbc import jdbc_append
from quayside.sinks.preview import preview_stream, preview_table
from quayside.sources.jdbc import jdbc_table_scan

CONNECTION = {"url": "jdbc:made-up://host/db", "user": "reader"}  # made up for the tests


class Recorder:
    """Stands for a reader or writer and keeps what it is told."""

    def __init__(self):
        self.told, self.read = {}, self

    write = property(lambda self: self)

    def options(self, **named):
        self.told |= named
        return self

    def option(self, name, value):
        return self.options(**{name: value})

    def __getattr__(self, name):
        return lambda *args: self.option(name, args)


def test_table_scans_are_cut_by_a_column():
    whole, parts = Recorder(), Recorder()
    jdbc_table_scan(whole, CONNECTION, "(SELECT 1) AS t")
    assert whole.told == {**CONNECTION, "format": ("jdbc",), "dbtable": "(SELECT 1) AS t", "load": ()}
    jdbc_table_scan(parts, CONNECTION, "t", "id", 1, 1000, 4)
    wanted = {"partitionColumn": "id", "lowerBound": "1", "upperBound": "1000", "numPartitions": "4"}
    assert wanted.items() <= parts.told.items()


def test_rows_are_appended_to_the_named_table():
    rows = Recorder()
    jdbc_append(rows, CONNECTION, "feedback")
    assert rows.told == {**CONNECTION, "format": ("jdbc",), "dbtable": "feedback", "mode": ("append",), "save": ()}


def test_previews_show_rows_whole(spark, tmp_path, capsys):
    long = "x" * 60
    table = spark.createDataFrame([(long,), ("y",)], "text string")
    preview_table(table, rows=1)
    assert long in capsys.readouterr().out
    table.write.parquet(str(tmp_path / "rows"))
    query = preview_stream(spark.readStream.schema(table.schema).parquet(str(tmp_path / "rows")), checkpoint=str(tmp_path / "checkpoint"))
    try:
        query.processAllAvailable()
        assert sum(progress.numInputRows for progress in query.recentProgress) == 2
    finally:
        query.stop()
