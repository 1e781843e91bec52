"""Helpers that create empty branch databases in Spark's bundled Derby (embedded, in-memory)."""

import uuid

from pyspark.sql import SparkSession

from tillhouse.model.branch import BRANCH_TABLES


def create_empty_database(spark: SparkSession) -> str:
    """Create a database without tables and return its JDBC URL."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    return url


def create_databases(
    spark: SparkSession, *schemas: str, timestamp_type: str = "VARCHAR(40)"
) -> str:
    """Create the six branch tables, with foreign keys, in each schema and return the JDBC URL."""
    sql_types = {"string": "VARCHAR(100)", "timestamp": timestamp_type}
    url = create_empty_database(spark)
    statement = spark._jvm.java.sql.DriverManager.getConnection(url).createStatement()
    for schema in schemas:
        for table in BRANCH_TABLES:
            fields = [
                field
                for field in table.as_delivered().fields
                if field.name != "branch_key"
            ]
            clauses = [
                f"{field.name} {sql_types.get(field.type, field.type)}"
                for field in fields
            ]
            clauses.append("PRIMARY KEY (id)")
            for key in table.foreign_keys:
                clauses.append(
                    f"FOREIGN KEY ({key.column}) REFERENCES {schema}.{key.parent.name}"
                )
            statement.execute(
                f"CREATE TABLE {schema}.{table.name} ({', '.join(clauses)})"
            )
    return url
