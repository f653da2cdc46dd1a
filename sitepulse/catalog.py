"""The stored warehouse as catalog tables, so that SQL users find every table by name.

Tables are external: the catalog points to the warehouse's folders and never
owns their files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse import schemas
from sitepulse.warehouse import Warehouse

# Cleaned logs, dimensions, derived tables and reports.
DATABASES = {
    "ods": ["ingest_logins", "ingest_actions", "ingest_timeouts"],
    "dim": ["refresh_channels"],
    "dw": [
        "build_login_facts", "build_action_facts", "build_error_facts", "build_page_deletions", "register_new_sites",
        "build_site_list", "count_new_sites", "count_active_sites", "compute_fault_rates",
    ],
    "dm": schemas.DAILY_EXPORTS + schemas.MONTHLY_EXPORTS,
}

COLUMN_COMMENTS = {
    "timestamp": "Time of the log line, epoch milliseconds",
    "process_timestamp": "Time at which the line was processed",
    "browser_type": "Browser name from the user agent",
    "browser_version": "Browser version from the user agent",
    "ip": "Address of the user",
    "city": "City of the address",
    "user_name": "Name of the user",
    "site_id": "Number of the site",
    "channel": "Code of the sales channel",
    "channel_name": "Name of the sales channel",
    "site_domain": "Domain that identifies the site",
    "site_create_name": "Name under which the site was created",
    "login_method": "How the user signed in",
    "page_num": "Pages of the site",
    "backup_num": "Backups of the site",
    "theme": "Theme of the editor",
    "load_time": "Load time of the login in milliseconds",
    "load_time_mark": "0 no load time, 1 under ten seconds, 2 longer",
    "load_error_mark": "1 if the site had a page timeout that day",
    "method_name": "Editor method that was called",
    "method_params": "Parameters of the call",
    "method_time": "Duration of the call in milliseconds",
    "page_link": "Page that timed out",
    "page_name": "Name of the deleted page",
    "error_info": "Timing details of the page as JSON",
    "error_time": "Display time of the timeout",
    "delete_time": "Display time of the deletion",
    "last_login": "Display time of the latest login that day",
    "start_date": "Day on which the site was registered",
    "day": "Day of the log file, yyyyMMdd",
    "month": "Month, yyyyMM",
    "id": "Number of the product line",
    "product": "Product name",
    "productid": "Product number",
    "manager": "Person in charge",
    "apitype": "Interface type of the product line",
    "user_dis_count": "New sites",
    "site_count_day": "Sites registered",
    "activity_count_day": "Distinct sites with a login",
    "error_cnt": "Distinct sites with a page timeout",
    "operate_cnt": "Distinct sites with an editor action",
    "fault_rate_day": "Sites with a timeout over sites with an action",
    "site_count_mth": "Sites registered up to the last day of the month",
    "activity_count_mth": "Mean daily active sites",
    "fault_rate_mth": "Mean of the daily fault rates",
    "operation_info": "The resource counts as text",
    "unitcountnum": "Units",
    "contentgroupcountnum": "Content groups",
    "contentcountnum": "Contents",
    "appgroupcountnum": "App groups",
    "sitetmplcountnum": "Site templates",
    "unitcountrate": "Share of units in all resources",
    "contentgroupcountrate": "Share of content groups in all resources",
    "contentcountrate": "Share of contents in all resources",
    "appgroupcountrate": "Share of app groups in all resources",
    "sitetmplcountrate": "Share of site templates in all resources",
}


def _location(spark: SparkSession, name: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def publish(wh: Warehouse) -> None:
    """Make every table of ``wh`` and all its partitions visible to SQL.

    Missing databases and tables are created and existing ones kept. An
    external table that points to another warehouse is pointed to this one,
    which leaves the other's files alone; a table that owns its files is an error.
    """
    spark = wh.spark
    for database, tables in DATABASES.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for table in tables:
            name, column = f"{database}.{table}", schemas.partition_column(table)
            fs, path = wh._fs_path(wh.path(table))
            location = fs.makeQualified(path).toString()
            if spark.catalog.tableExists(name) and _location(spark, name) != location:
                if spark.catalog.getTable(name).tableType != "EXTERNAL":
                    raise ValueError(f"{name} exists and is not a table of a stored warehouse")
                spark.sql(f"DROP TABLE {name}")
            fields = ", ".join(
                f"{f.name} {f.dataType.simpleString()} COMMENT '{COLUMN_COMMENTS[f.name]}'" for f in schemas.schema(table).fields
            )
            partitioned = f" PARTITIONED BY ({column})" if column else ""
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fields}) USING parquet{partitioned} LOCATION '{location}'")
            if column and wh.has_data(table):
                spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
            spark.catalog.refreshTable(name)


def table_overview(spark: SparkSession) -> DataFrame:
    """Per published table, its columns, partition column, partitions with rows and rows, all read by name."""

    def overview(database: str, table: str) -> DataFrame:
        rows, column = spark.table(f"{database}.{table}"), schemas.partition_column(table)
        return rows.agg(
            F.count_distinct(F.col(column) if column else F.lit(None)).alias("partitions"), F.count(F.lit(1)).alias("row_count")
        ).select(
            F.lit(database).alias("database_name"),
            F.lit(table).alias("table_name"),
            F.lit(column).cast("string").alias("partition_column"),
            F.lit(len(rows.columns)).alias("column_count"),
            "partitions",
            "row_count",
        )

    return reduce(DataFrame.unionByName, [overview(d, t) for d, tables in DATABASES.items() for t in tables])
