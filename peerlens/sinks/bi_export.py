"""Publishing the marts to an external SQL database that a BI tool reads.

Each mart is written with Spark's JDBC writer into a staging table, then swapped
in with two renames inside one database transaction, so a BI reader sees the old
copy or the new one, never a half-written table. The swap statements are plain
SQL that PostgreSQL (transactional DDL) runs as given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _execute_in_transaction(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace ``table`` in the database at ``url`` by the rows of ``df``, all or nothing."""
    spark = df.sparkSession
    staging, retired = f"{table}__incoming", f"{table}__previous"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties)
    _execute_in_transaction(
        spark,
        url,
        properties,
        [
            f"DROP TABLE IF EXISTS {retired}",
            f"ALTER TABLE IF EXISTS {table} RENAME TO {retired}",
            f"ALTER TABLE {staging} RENAME TO {table}",
            f"DROP TABLE IF EXISTS {retired}",
        ],
    )


def export_marts_to_bi(marts: dict[str, DataFrame], url: str, properties: dict[str, str]) -> DataFrame:
    """Export every mart under its own name; one row per table with the rows now in the target."""
    spark = next(iter(marts.values())).sparkSession
    parts = []
    for name, df in marts.items():
        export_table(df, url, name, properties)
        counted = spark.read.jdbc(url, name, properties=properties).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        parts.append(counted.select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
