"""Keep a table of each key's latest value: merge semantics, idempotent on replay.

The transforms here compute the table as it must look after the merge; the
writers push the same rows to a JDBC database, a key-value hash or a search
index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import long_text


def latest_per_key(records: DataFrame, key: str, value: str, order: list[str]) -> DataFrame:
    """(key, value) of each key's last record by ``order``; partial aggregation before the shuffle."""
    last = F.max_by(F.col(value), F.struct(*[F.col(c) for c in order]))
    return records.groupBy(key).agg(last.alias(value))


def merge_into(board: DataFrame, latest: DataFrame, key: str, value: str, value_type: str = "double") -> DataFrame:
    """The target table after merging ``latest`` into it by ``key``.

    Rows whose key matches get the new value (duplicate keys all updated);
    each new key gets one row; other rows, nulls included, stay as they are.
    """
    upd = latest.select(F.col(key).alias("_k"), F.col(value).cast(value_type).alias("_v"))
    cur = board.select(F.col(key).alias("_b"), F.col(value).cast(value_type).alias("_old"))
    # One full outer join covers all three cases: matched rows (every duplicate
    # of a key) take the new value, board-only rows keep theirs, and keys only
    # in ``latest`` (one row each) are added.
    joined = cur.join(upd, cur["_b"] == upd["_k"], "full_outer")
    return joined.select(F.coalesce(F.col("_b"), F.col("_k")).alias(key),
                         F.when(F.col("_k").isNotNull(), F.col("_v")).otherwise(F.col("_old")).alias(value))


def hash_entries(latest: DataFrame, key: str, value: str, hash_name: str) -> DataFrame:
    """(hash, field, value) entries of a key-value hash, values as decimal text."""
    return latest.select(F.lit(hash_name).alias("hash"), F.col(key).alias("field"),
                         long_text(F.col(value)).alias("value"))


def search_documents(records: DataFrame, index: str, fields: dict[str, str]) -> DataFrame:
    """One all-string document per record for ``index``; ``fields`` maps document field -> column."""
    return records.select(F.lit(index).alias("index"),
                          *[F.col(col).cast("string").alias(name) for name, col in fields.items()])


def write_with_client(rows: DataFrame, client_factory: Callable[[], object],
                      send: Callable[[object, list], None], batch_size: int = 500) -> None:
    """Send rows in batches through a client opened once per task (pipelined writes, bulk requests).

    ``client_factory`` runs on the executors; ``send(client, rows)`` writes
    one batch. Writes must be idempotent (hash sets, upserts by id) for
    replays to be safe, or appends when duplicates are acceptable.
    """
    def per_partition(it: Iterable):
        client = client_factory()
        try:
            batch = []
            for row in it:
                batch.append(row)
                if len(batch) >= batch_size:
                    send(client, batch)
                    batch = []
            if batch:
                send(client, batch)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    rows.foreachPartition(per_partition)


def jdbc_upsert(latest: DataFrame, url: str, table: str, key: str, value: str,
                properties: dict[str, str] | None = None, staging: str | None = None,
                quote: str = '"', staging_column_types: str | None = None) -> None:
    """Merge (key, value) rows into a JDBC table: update matching rows, insert missing keys.

    The rows are first written to a staging table with Spark's JDBC writer,
    then one UPDATE and one INSERT ... WHERE NOT EXISTS statement run in a
    transaction, which is idempotent when replayed. Column names are quoted
    with ``quote`` the way Spark's writer creates them (use a backtick for
    MySQL). ``staging_column_types`` declares the staging columns (for
    example ``car_id VARCHAR(64)``) where the database's default string type
    cannot be compared with the target's key.
    """
    props = dict(properties or {})
    staging = staging or f"{table}_staging"
    writer = latest.select(key, value).write.mode("overwrite")
    if staging_column_types:
        writer = writer.option("createTableColumnTypes", staging_column_types)
    writer.jdbc(url, staging, properties=props)
    spark = latest.sparkSession
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    k, v = f"{quote}{key}{quote}", f"{quote}{value}{quote}"
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(
            f"UPDATE {table} SET {v} = (SELECT s.{v} FROM {staging} s WHERE s.{k} = {table}.{k}) "
            f"WHERE EXISTS (SELECT 1 FROM {staging} s WHERE s.{k} = {table}.{k})")
        stmt.executeUpdate(
            f"INSERT INTO {table} ({k}, {v}) SELECT s.{k}, s.{v} FROM {staging} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{k} = s.{k})")
        conn.commit()
        stmt.close()
    finally:
        conn.close()
