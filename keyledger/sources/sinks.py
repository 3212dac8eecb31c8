"""Writers: JSON lines, previews and per-slice exports."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines into the new folder ``path``.

    An existing folder is an error and is left unchanged.  Members whose value is null
    are left out of their object, so reading back with the same schema restores them.
    """
    df.write.mode("errorifexists").json(path)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """At most ``n`` rows of ``df`` for display; Spark stops reading once it has them."""
    return df.limit(n)


@contextmanager
def aborting(conn: object, abort: Callable[[object], None] | None):
    """Calls ``abort(conn)`` when the work inside fails, and passes the error on."""
    try:
        yield
    except BaseException:
        if abort is not None:
            abort(conn)
        raise


def export_partitions(
    df: DataFrame,
    open_connection: Callable[[int], object],
    write_rows: Callable[[object, Iterable[Row]], None],
    close_connection: Callable[[object], None],
    abort_connection: Callable[[object], None] | None = None,
) -> None:
    """Hand every slice of ``df`` to user code that opens one connection per slice.

    ``open_connection(slice_id)`` runs once per slice on the executor that holds it,
    ``write_rows(conn, rows)`` receives the slice's rows as an iterator, and
    ``close_connection(conn)`` commits.  A failed slice is retried by Spark, so the
    store must treat a second delivery of the same slice as a replacement; errors
    propagate and fail the job instead of being swallowed, after ``abort_connection(conn)``
    has released the connection without committing.
    """

    def run_slice(rows: Iterable[Row]) -> None:
        from pyspark import TaskContext

        slice_id = TaskContext.get().partitionId()
        conn = open_connection(slice_id)
        with aborting(conn, abort_connection):
            write_rows(conn, rows)
        close_connection(conn)

    df.foreachPartition(run_slice)


def export_batches(
    df: DataFrame,
    open_connection: Callable[[int], object],
    write_frame: Callable[[object, object], None],
    close_connection: Callable[[object], None],
    abort_connection: Callable[[object], None] | None = None,
) -> int:
    """Like ``export_partitions``, but ``write_frame(conn, frame)`` receives the slice's
    rows as pandas DataFrames (Arrow batches) instead of one row at a time.

    Returns the number of rows exported.  Connections, retries and errors behave as in
    ``export_partitions``.
    """
    import pandas as pd
    from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

    integral = [f.name for f in df.schema.fields if isinstance(f.dataType, (ByteType, ShortType, IntegerType, LongType))]

    def run_slice(frames):
        from pyspark import TaskContext

        conn = open_connection(TaskContext.get().partitionId())
        rows = 0
        with aborting(conn, abort_connection):
            for frame in frames:
                # Integer columns with nulls arrive as floats; keep them integers.
                for name in integral:
                    frame[name] = frame[name].astype("Int64")
                write_frame(conn, frame)
                rows += len(frame)
        close_connection(conn)
        yield pd.DataFrame({"rows": [rows]})

    counts = df.mapInPandas(run_slice, "rows long").agg({"rows": "sum"}).first()[0]
    return int(counts or 0)


class FolderStore:
    """A small outside store: one JSON-lines file per slice in a shared folder or object store.

    ``open`` starts a private file for the slice's attempt and ``close`` renames it to
    the slice's final name, so a retried slice replaces its earlier delivery.
    """

    def __init__(self, folder: str):
        self.folder = folder if ":" in folder.split("/")[0] else f"file://{folder}"

    def _place(self):
        from pyarrow import fs

        return fs.FileSystem.from_uri(self.folder)

    def open(self, slice_id: int):
        import uuid

        store, folder = self._place()
        store.create_dir(folder, recursive=True)
        tmp = f"{folder}/.slice-{slice_id:05d}-{uuid.uuid4().hex}.tmp"
        return {"slice": slice_id, "tmp": tmp, "fh": store.open_output_stream(tmp)}

    @staticmethod
    def write(conn, rows) -> None:
        import json

        for row in rows:
            record = {k: v for k, v in row.asDict().items() if v is not None}
            conn["fh"].write((json.dumps(record, ensure_ascii=False) + "\n").encode())

    @staticmethod
    def write_frame(conn, frame) -> None:
        import json

        import pandas as pd

        def present(v) -> bool:
            if v is None or v is pd.NA:
                return False
            return not (isinstance(v, float) and v != v)

        for record in frame.to_dict(orient="records"):
            clean = {k: v for k, v in record.items() if present(v)}
            conn["fh"].write((json.dumps(clean, ensure_ascii=False, default=int) + "\n").encode())

    def close(self, conn) -> None:
        store, folder = self._place()
        conn["fh"].close()
        store.move(conn["tmp"], f"{folder}/slice-{conn['slice']:05d}.json")

    def abort(self, conn) -> None:
        """Drop the file of a failed attempt."""
        conn["fh"].close()
        self._place()[0].delete_file(conn["tmp"])
