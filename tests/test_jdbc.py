"""The JDBC reader's slicing, checked against a stand-in for Spark's reader.

No database is reachable here, so the stand-in records the calls the reader makes and
answers the bounds query itself; the URL and credentials are made up for the test.
"""

from keyledger.sources.jdbc import append_rows, read_sliced


class _Loaded:
    def __init__(self, row):
        self._row = row

    def first(self):
        return self._row


class _Reader:
    def __init__(self, bounds):
        self.bounds = bounds
        self.calls = []
        self.options_seen = {}

    def format(self, name):
        self.options_seen["format"] = name
        return self

    def option(self, key, value):
        self.options_seen[key] = value
        return self

    def options(self, **kw):
        self.options_seen.update(kw)
        return self

    def load(self):
        return _Loaded(self.bounds)

    def jdbc(self, url, table, **kw):
        self.calls.append((url, table, kw))
        return "frame"


class _Session:
    def __init__(self, bounds):
        self.read = _Reader(bounds)


PROPS = {"user": "made-up-user", "password": "made-up-password"}


def test_reads_in_range_slices_between_min_and_max():
    spark = _Session((3, 97))
    assert read_sliced(spark, "jdbc:made-up://db", "person_scores", "score", 8, PROPS) == "frame"
    assert "MIN(score)" in spark.read.options_seen["query"]
    url, table, kw = spark.read.calls[0]
    assert (url, table) == ("jdbc:made-up://db", "person_scores")
    assert kw["column"] == "score" and kw["lowerBound"] == 3 and kw["upperBound"] == 98
    assert kw["numPartitions"] == 8 and kw["properties"]["fetchsize"] == "10000"
    assert kw["properties"]["user"] == "made-up-user"


def test_an_empty_or_all_null_column_is_read_whole():
    spark = _Session((None, None))
    read_sliced(spark, "jdbc:made-up://db", "t", "score", 8, PROPS)
    _, _, kw = spark.read.calls[0]
    assert "column" not in kw and kw["properties"]["fetchsize"] == "10000"


def test_append_passes_batch_size_and_mode():
    seen = {}

    class _Writer:
        def jdbc(self, url, table, mode, properties):
            seen.update(url=url, table=table, mode=mode, properties=properties)

    class _Frame:
        write = _Writer()

    append_rows(_Frame(), "jdbc:made-up://db", "enriched", PROPS, batch_size=500)
    assert seen["mode"] == "append" and seen["properties"]["batchsize"] == "500" and seen["table"] == "enriched"
