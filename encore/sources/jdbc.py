"""Warehouse tables over JDBC.

A load replaces the table (drop and recreate), like a full refresh; ``replace``
loads beside the old table first, so that readers never see a half-loaded one. The
connection comes from the caller; ``warehouse_from_conf`` reads it from the
session (``spark.encore.warehouse.url`` and ``spark.encore.warehouse.driver``,
plus ``user``, ``password``, ``batchsize`` and ``numPartitions``, the most
connections that a load opens, under the same prefix). In local mode, when
nothing is configured, an in-memory embedded Derby database stands in; it
lives inside the one JVM and opens no port.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

CONF_PREFIX = "spark.encore.warehouse."
LOCAL_URL = "jdbc:derby:memory:encore_warehouse;create=true"
LOCAL_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


@dataclass(frozen=True)
class Warehouse:
    url: str
    properties: dict = field(default_factory=dict)

    def write(self, df: DataFrame, table: str, num_partitions: int | None = None) -> None:
        """Replace ``table`` with the rows of ``df``."""
        props = dict(self.properties)
        if num_partitions:
            props["numPartitions"] = str(num_partitions)
        df.write.jdbc(self.url, table, mode="overwrite", properties=props)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=dict(self.properties))

    def read_split(self, spark: SparkSession, table: str, column: str, connections: int) -> DataFrame:
        """Read ``table`` over up to ``connections`` connections, each with its range of the numeric ``column``.
        The ranges are equal parts of what lies between the column's bounds, so any row is in one of them."""
        low, high = self.read(spark, f"""(SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {table}) bounds""").first()
        if low is None or low == high:
            return self.read(spark, table)
        return spark.read.jdbc(self.url, table, column=column, lowerBound=low, upperBound=high, numPartitions=connections, properties=dict(self.properties))

    def replace(self, df: DataFrame, table: str, connections: int | None = None) -> None:
        """Load ``df`` into a staging table, then put that in the place of ``table`` in one transaction."""
        spark, staged = df.sparkSession, f"{table}_staged"
        self.write(df, staged, connections)
        connection = self._connect(spark)
        try:
            connection.setAutoCommit(False)
            names = {table, table.upper(), table.lower()}  # databases fold unquoted names in one way or the other
            known = any(connection.getMetaData().getTables(None, None, name, None).next() for name in names)
            statement = connection.createStatement()
            if known:
                statement.executeUpdate(f"DROP TABLE {table}")
            derby = self.url.startswith("jdbc:derby:")
            statement.executeUpdate(f"RENAME TABLE {staged} TO {table}" if derby else f"ALTER TABLE {staged} RENAME TO {table}")
            connection.commit()
        finally:
            connection.close()

    def _connect(self, spark: SparkSession):
        """A connection of the session's own, through the same driver that Spark loads with."""
        jvm = spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(self.url, "none", jvm.org.apache.spark.api.python.PythonUtils.toScalaMap(dict(self.properties)))
        return jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory(options).apply(-1)


def warehouse_from_conf(spark: SparkSession) -> Warehouse:
    conf = spark.sparkContext.getConf()
    url = conf.get(CONF_PREFIX + "url", None)
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CONF_PREFIX}url to the warehouse's JDBC URL")
        return Warehouse(LOCAL_URL, {"driver": LOCAL_DRIVER})
    props = {}
    for key in ("driver", "user", "password", "batchsize", "numPartitions"):
        value = conf.get(CONF_PREFIX + key, None)
        if value is not None:
            props[key] = value
    return Warehouse(url, props)
